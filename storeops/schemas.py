"""Declared schemas of the lake tables and of the published reports.

Every column is nullable: the sources are hand-kept or exported from operational
systems and none of them enforces keys.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
D = T.DoubleType()
B = T.BooleanType()
MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()
DATE = T.DateType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SALES_KEYS = (
    ("employee_id", L),
    ("store_id", L),
    ("division_id", L),
    ("region_id", L),
    ("sale_year", I),
    ("sale_month", I),
    ("sale_day", I),
)

# Activity indicators of the seller panel, in published order; names are the source's.
INDICATOR_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("cod_10_digitos_vendedor", S),
    ("total_leads_mes", L),
    ("total_leads_semana", L),
    ("total_leads_semana_prev", L),
    ("periodo_leads_semana_prev", S),
    ("total_leads_ontem", L),
    ("leads_posicao_mes", L),
    ("leads_posicao_semana", L),
    ("total_vendas_vo_mes", L),
    ("total_vendas_vo_semana", L),
    ("total_vendas_vo_ontem", L),
    ("vendas_vo_posicao_semana", L),
    ("vendas_vo_posicao_mes", L),
    ("total_viamais_mes", L),
    ("total_viamais_semana", L),
    ("total_viamais_semana_prev", L),
    ("periodo_viamais_semana_prev", S),
    ("total_viamais_ontem", L),
    ("posicao_viamais_semana", L),
    ("posicao_viamais_mes", L),
    ("total_zap_mes", L),
    ("total_zap_semana", L),
    ("total_zap_ontem", L),
    ("posicao_zap_semana", L),
    ("posicao_zap_mes", L),
    ("total_app_dois_mes", L),
    ("total_app_dois_semana", L),
    ("total_app_dois_ontem", L),
    ("total_app_dois_semana_prev", L),
    ("periodo_app_dois_semana_prev", S),
    ("posicao_app_dois_semana", L),
)

TABLES: dict[str, T.StructType] = {
    "stores": _struct(
        ("store_id", L),
        ("hours_weekday", S),
        ("hours_saturday", S),
        ("hours_sunday", S),
        ("manager_id", L),
        ("manager_name", S),
        ("brand", S),
    ),
    "rollout": _struct(("store_id", L)),
    "employees": _struct(
        ("employee_id", L), ("full_name", S), ("job_title", S), ("company_id", I)
    ),
    "roles": _struct(("employee_id", S), ("role", S)),
    "users": _struct(("user_id", L), ("username", S), ("team", S)),
    "indicators": _struct(("employee_id", L), *INDICATOR_COLUMNS),
    "merchandise_sales": _struct(
        *SALES_KEYS,
        ("merch_target", MONEY),
        ("merch_actual", MONEY),
        ("credit_target", MONEY),
        ("credit_actual", MONEY),
    ),
    "service_sales": _struct(
        *SALES_KEYS, ("service_target", MONEY), ("service_actual", MONEY)
    ),
    "category_flash": _struct(
        ("store_id", L),
        ("division_id", L),
        ("region_id", L),
        ("category", S),
        ("merch_target", MONEY),
        ("store_actual", MONEY),
        ("online_actual", MONEY),
    ),
    "punches": _struct(
        ("punch_id", S),
        ("employee_id", L),
        ("store_id", L),
        ("punch_date", S),
        ("punch_time", S),
        ("company_id", I),
    ),
    "tickets": _struct(
        ("ticket_id", S),
        ("store_id", L),
        ("status", S),
        ("customer_name", S),
        ("created_at", TS),
        ("started_at", TS),
        ("finished_at", TS),
        ("exported_at", TS),
    ),
    "chat_claims": _struct(("claim_id", L), ("ticket_id", S), ("employee_id", L)),
    "sent_alerts": _struct(("alert_id", L), ("run_date", DATE), ("user_id", L), ("kind", S)),
    "shifts": _struct(
        ("shift_id", L),
        ("employee_id", L),
        ("store_id", L),
        ("company_id", I),
        ("schedule_id", L),
        ("start_time", S),
        ("end_date", S),
        ("end_time", S),
        ("daily_minutes", I),
        ("break_minutes", I),
        ("tolerance_minutes", I),
    ),
    "incentives": _struct(
        ("incentive_id", L),
        ("employee_id", L),
        ("company", S),
        ("year", I),
        ("month", I),
        ("indicator", S),
        ("min_pct", I),
        ("reward", MONEY),
    ),
    "deliveries": _struct(("delivery_id", L), ("login", S), ("run_date", DATE), ("sent_at", TS), ("status", S)),
}

TICKET_COLUMNS = [f.name for f in TABLES["tickets"].fields]

OUTBOX_FIELDS = ("type", "image_url", "send_at", "text", "intent")

# Ticket statuses of the chat queue.
WAITING = "NAO_INICIADO"
STARTED = "INICIADO"
IN_PROGRESS = "EM_ANDAMENTO"
FINISHED = "FINALIZADO"
CANCELLED = "CANCELADO"
QUEUE_STATUSES = (WAITING, STARTED, IN_PROGRESS, FINISHED)
