"""Operations for preparing text, page and vector collections for language-model training."""
