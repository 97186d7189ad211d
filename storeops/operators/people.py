"""Staff register, roles and messaging accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeops.functions.text import login_text, short_name

LOGIN_OFFSET = 2_100_000_000
SELLER_COMPANY = 21
SELLER_ROLE = "Vendedor"
OBSERVER_TAG = "#Obrigatórios"


def seller_title(job_title: Column, company_id: Column, company: int, strict: bool = False) -> Column:
    """Scorecard eligibility by job title, case-insensitive.

    A title containing ``VENDEDOR`` qualifies in any company; ``ASSESSOR DE VENDAS``
    qualifies when it lacks ``APRENDIZ`` and the company matches. With ``strict``
    both exclusions apply to both titles.
    """
    t = F.upper(job_title)
    in_company = company_id == company
    not_apprentice = ~t.contains("APRENDIZ")
    advisor = t.contains("ASSESSOR DE VENDAS") & not_apprentice & in_company
    seller = t.contains("VENDEDOR")
    if strict:
        seller = seller & not_apprentice & in_company
    return seller | advisor


def seller_roster(
    employees: DataFrame,
    company: int = SELLER_COMPANY,
    offset: int = LOGIN_OFFSET,
    strict: bool = False,
) -> DataFrame:
    """Employees eligible for the scorecard with display name and numeric login."""
    return employees.filter(
        F.coalesce(seller_title(F.col("job_title"), F.col("company_id"), company, strict), F.lit(False))
    ).select(
        "employee_id",
        "full_name",
        "job_title",
        "company_id",
        short_name(F.col("full_name")).alias("short_name"),
        (F.col("employee_id") + F.lit(offset).cast("long")).alias("username"),
    )


def role_employee_id(text: Column) -> Column:
    """Employee id written in the roles extract: trimmed, optional ``.0`` ending."""
    digits = F.regexp_extract(F.trim(text), r"^([0-9]+)(\.0)?$", 1)
    return F.when(digits != "", digits.try_cast("long"))


def employees_with_role(roles: DataFrame, role: str = SELLER_ROLE) -> DataFrame:
    """Distinct employee ids whose role is exactly ``role`` (case-sensitive)."""
    return (
        roles.filter(F.col("role") == role)
        .select(role_employee_id(F.col("employee_id")).alias("employee_id"))
        .filter(F.col("employee_id").isNotNull())
    )


def accounts_by_login(people: DataFrame, id_col: str, users: DataFrame, offset: int = LOGIN_OFFSET) -> DataFrame:
    """Inner join of people to messaging accounts by the login rule.

    Logins are compared as text so that ids above the 32-bit range cannot overflow.
    """
    keyed = people.withColumn("_login", login_text(F.col(id_col), offset))
    acc = users.select(F.col("user_id"), F.col("username").alias("_login"))
    return keyed.join(acc, "_login", "inner").drop("_login")


def employee_accounts(employees: DataFrame, users: DataFrame, offset: int = LOGIN_OFFSET) -> DataFrame:
    keyed = employees.select("employee_id", login_text(F.col("employee_id"), offset).alias("username"))
    return keyed.join(users.select("username", "user_id"), "username", "inner").select(
        "employee_id", "username", "user_id"
    )


def observers(users: DataFrame, tag: str = OBSERVER_TAG) -> DataFrame:
    """Accounts with id, username and team present whose team carries the tag (exact case)."""
    return users.na.drop(subset=["user_id", "username", "team"]).filter(F.col("team").contains(tag))
