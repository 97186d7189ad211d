"""Messages to staff: results, delivery checks, responses to alerts and account upkeep."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeops.functions.clock import minutes_between, to_local
from storeops.functions.text import login_text
from storeops.operators import attainment as att
from storeops.operators.attendance import valid_punches
from storeops.operators.people import LOGIN_OFFSET, SELLER_COMPANY, accounts_by_login, seller_roster
from storeops.operators.schedules import at_minute, planned_shifts
from storeops.operators.sequences import overlapping_periods
from storeops.operators.stores import store_open_status
from storeops.operators.tickets import real_waits, shown_waits, store_queue_depth
from storeops.plans.common import run_clock, tables, tickets_at
from storeops.schemas import OUTBOX_FIELDS
from storeops.session import checkpoint_dataframe
from storeops.sinks import publish

DELIVERED = "ENTREGUE"


def cleaned_login(login: Column) -> Column:
    """A login without outer spaces and one ``.0`` ending, as spreadsheets leave it."""
    return F.regexp_replace(F.trim(login), r"\.0$", "")


def employee_of_login(login: Column, offset: int) -> Column:
    """The employee that a cleaned login stands for; NULL for other accounts."""
    number = F.when(login.rlike(r"\A[1-9][0-9]{0,17}\z"), login.try_cast("long"))
    return F.when(number > offset, number - F.lit(offset).cast("long"))


def results_message() -> Column:
    """The label, then each percentage that is known."""
    parts = [
        F.concat(F.lit(f"{name}: "), F.format_string("%.1f%%", F.col(column)))
        for name, column in (("Mercantil", "merch_pct"), ("CDC", "credit_pct"), ("S&S", "service_pct"))
    ]
    known = [F.when(F.col(c).isNotNull(), part) for c, part in zip(("merch_pct", "credit_pct", "service_pct"), parts)]
    return F.concat_ws(" | ", F.concat(F.lit("Seu mês até ontem: "), F.col("label")), *known)


def outbox_fields() -> list[Column]:
    """The fixed delivery fields of every outbox row."""
    return [F.lit("message" if name == "type" else "").alias(name) for name in OUTBOX_FIELDS]


def seller_results(spark: SparkSession, tables_dir: str, as_of=None, offset: int = LOGIN_OFFSET) -> DataFrame:
    """Month-to-date results of each scorecard seller, one row per messaging account."""
    t = tables(spark, tables_dir)
    scores = att.month_to_date_attainment(t.merchandise_sales, t.service_sales, run_clock(spark, as_of).yesterday, ["employee_id"])
    roster = seller_roster(t.employees, SELLER_COMPANY, offset).select("employee_id")
    return accounts_by_login(att.classify_attainment(scores).join(roster, "employee_id"), "employee_id", t.users, offset)


def results_push(spark: SparkSession, tables_dir: str, as_of=None, offset: int = LOGIN_OFFSET) -> DataFrame:
    """Each scorecard seller's own month-to-date results, one row per messaging account.

    Published as the newest version of the table ``results/<run date>``: a re-run replaces
    that date, and other dates stay.
    """
    clock = run_clock(spark, as_of)
    push = seller_results(spark, tables_dir, as_of, offset).select(
        "user_id", "employee_id", "has_target", "merch_pct", "credit_pct", "service_pct", "status", "label",
        results_message().alias("message"), *outbox_fields(), F.lit(clock.local_date).alias("run_date"),
    )
    return publish(push, f"results/{clock.local_date}")


def results_pull_refresh(spark: SparkSession, tables_dir: str, as_of=None, offset: int = LOGIN_OFFSET) -> DataFrame:
    """The answers that staff pull in chat: a seller's own figures, a manager's store figures.

    Each profile's answers are published as the newest version of ``answers/<profile>``.
    """
    clock = run_clock(spark, as_of)
    t = tables(spark, tables_dir)
    figures = ["merch_pct", "credit_pct", "service_pct"]
    sellers = seller_results(spark, tables_dir, as_of, offset).select("user_id", F.col("employee_id").alias("scope_id"), *figures)
    managed = t.stores.select("manager_id", "store_id").dropna().distinct()
    scores = att.store_attainment(
        att.month_to_date(t.merchandise_sales, clock.yesterday), att.month_to_date(t.service_sales, clock.yesterday)
    )
    managers = accounts_by_login(managed, "manager_id", t.users, offset).join(scores, "store_id", "left")
    answers = {"vendedor": sellers, "gerente": managers.select("user_id", F.col("store_id").alias("scope_id"), *figures)}
    written = [
        publish(
            rows.select(F.lit(profile).alias("profile"), "*", clock.local_col().alias("refreshed_at")), f"answers/{profile}"
        )
        for profile, rows in answers.items()
    ]
    return written[0].unionByName(written[1])


def morning_message() -> Column:
    """Yesterday's sales where known, then the queue and the staff planned for today."""
    sales = F.format_string("Vendas de ontem: R$ %s de R$ %s", F.col("merch_actual").cast("string"), F.col("merch_target").cast("string"))
    known = F.when(F.col("merch_actual").isNotNull() & F.col("merch_target").isNotNull(), sales)
    return F.concat_ws(
        ". ", F.lit("Bom dia"), known, F.format_string("Clientes na fila: %d", "waiting"), F.format_string("Equipe prevista: %d", "planned_staff")
    )


def good_morning_push(spark: SparkSession, tables_dir: str, as_of=None, offset: int = LOGIN_OFFSET) -> DataFrame:
    """The morning message of each manager of a store that trades today.

    Published as the newest version of the table ``good_morning/<run date>``: a re-run
    replaces that date, and other dates stay.
    """
    clock = run_clock(spark, as_of)
    t = tables(spark, tables_dir)
    managed = store_open_status(t.stores, clock).select("store_id", "manager_id")
    recipients = accounts_by_login(managed, "manager_id", t.users, offset).select("user_id", "store_id").distinct()
    before = clock.local_date - dt.timedelta(days=1)
    sales = att.store_daily_sales(att.month_to_date(t.merchandise_sales, before), att.month_to_date(t.service_sales, before))
    yesterday = sales.filter(F.col("sale_date") == F.lit(before)).select("store_id", "merch_actual", "merch_target")
    queue = store_queue_depth(tickets_at(spark, tables_dir, clock.as_of)).select("store_id", F.col("waiting_tickets").alias("waiting"))
    today = planned_shifts(t.shifts).filter(F.to_date("planned_start") == F.lit(clock.local_date))
    staff = today.groupBy("store_id").agg(F.count_distinct("employee_id").alias("planned_staff"))
    rows = recipients.join(yesterday, "store_id", "left").join(queue, "store_id", "left").join(staff, "store_id", "left")
    push = rows.fillna(0, ["waiting", "planned_staff"]).select(
        "user_id", "store_id", "merch_actual", "merch_target", "waiting", "planned_staff",
        morning_message().alias("message"), *outbox_fields(), F.lit(clock.local_date).alias("run_date"),
    )
    return publish(push, f"good_morning/{clock.local_date}")


def alert_delivery_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published alerts against delivered messages per run date and recipient.

    Both sides become counts of one table before the only grouping, which combines on the
    map side and lets alerts without a login meet each other.
    """
    t = tables(spark, tables_dir)
    none, one = F.lit(0), F.lit(1)
    alerts = t.sent_alerts.join(t.users.select("user_id", "username"), "user_id", "left").select(
        "run_date", cleaned_login(F.col("username")).alias("login"), one.alias("a"), none.alias("d"), none.alias("n")
    )
    arrived = F.coalesce(F.col("status") == DELIVERED, F.lit(False)).cast("int")
    attempts = t.deliveries.dropDuplicates(["delivery_id"]).select(
        "run_date", cleaned_login(F.col("login")).alias("login"), none.alias("a"), arrived.alias("d"), (1 - arrived).alias("n")
    )
    counts = alerts.unionByName(attempts).groupBy("run_date", "login").agg(
        F.sum("a").alias("alerts"), F.sum("d").alias("delivered"), F.sum("n").alias("not_delivered")
    )
    gap = F.col("alerts") - F.col("delivered")
    return counts.withColumn("missing", F.greatest(gap, F.lit(0).cast("long"))).withColumn(
        "surplus", F.greatest(-gap, F.lit(0).cast("long"))
    )


def delivered_alerts(deliveries: DataFrame, offset: int = LOGIN_OFFSET) -> DataFrame:
    """Messages that reached an employee, once each."""
    return (
        deliveries.filter(F.col("status") == DELIVERED)
        .dropDuplicates(["delivery_id"])
        .withColumn("employee_id", employee_of_login(cleaned_login(F.col("login")), offset))
        .filter(F.col("employee_id").isNotNull())
        .select("delivery_id", "employee_id", "run_date", "sent_at")
    )


def alert_response(
    spark: SparkSession, tables_dir: str, offset: int = LOGIN_OFFSET, window_minutes: int = 30
) -> DataFrame:
    """For every delivered alert, the chats its recipient started soon after.

    Time is cut into slots as long as the window. An alert looks into its own slot and the
    next one, so the search is an equi-join on employee and slot, however long the history.
    """
    t = tables(spark, tables_dir)
    slot = lambda ts: F.floor(F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), ts) / (60 * window_minutes))
    alerts = delivered_alerts(t.deliveries, offset)
    chats = claimed_chats(spark, tables_dir).filter(F.col("started_at").isNotNull()).select("employee_id", "started_at", slot(F.col("started_at")).alias("_slot"))
    looks = alerts.withColumn("_slot", F.explode(F.array(slot(F.col("sent_at")), slot(F.col("sent_at")) + 1)))
    end = F.col("sent_at") + F.make_dt_interval(mins=F.lit(window_minutes))
    inside = F.when((F.col("started_at") >= F.col("sent_at")) & (F.col("started_at") < end), F.col("started_at"))
    found = looks.join(chats, ["employee_id", "_slot"], "left").groupBy("delivery_id", "employee_id", "run_date", "sent_at").agg(
        F.count(inside).alias("chats_started"), F.min(inside).alias("first_started_at")
    )
    return found.withColumn("response_min", minutes_between(F.col("sent_at"), F.col("first_started_at")))


def alert_accuracy(spark: SparkSession, tables_dir: str, offset: int = LOGIN_OFFSET) -> DataFrame:
    """For every delivered alert, the queue that the exports showed then and the real one.

    A manager's alert belongs to the managed store, anyone else's to the store where the
    employee last clocked in that day. Both queues are counts of periods that contain the
    moment of sending: periods in which the newest export called a ticket waiting, and
    periods between a ticket's creation and its start.
    """
    t = tables(spark, tables_dir)
    alerts = delivered_alerts(t.deliveries, offset).withColumn("_local", to_local(F.col("sent_at")))
    managed = t.stores.dropna(subset=["manager_id", "store_id"]).groupBy(F.col("manager_id").alias("employee_id")).agg(F.min("store_id").alias("_managed"))
    made = valid_punches(t.punches).select(
        "employee_id", F.col("work_day").alias("_day"), "store_id", at_minute(F.col("work_day"), F.col("minute")).alias("_at")
    )
    seen = F.when(F.col("_at") <= F.col("_local"), F.struct(F.col("_at"), (-F.col("store_id")).alias("_store")))
    placed = (
        alerts.withColumn("_day", F.to_date("_local")).join(made, ["employee_id", "_day"], "left")
        .groupBy("delivery_id", "employee_id", "sent_at").agg(F.max(seen).alias("_last"))
        .join(managed, "employee_id", "left")
        .select("delivery_id", "employee_id", "sent_at", F.coalesce("_managed", -F.col("_last._store")).alias("store_id"))
    )
    placed = checkpoint_dataframe(placed)
    tickets = tickets_at(spark, tables_dir, columns=["store_id", "created_at", "started_at"])
    counted = overlapping_periods(
        shown_waits(t.tickets).withColumn("queue", F.lit("shown")).unionByName(real_waits(tickets).withColumn("queue", F.lit("real"))),
        placed.filter("store_id is not null").select("delivery_id", "store_id", F.col("sent_at").alias("at"), F.explode(F.array(F.lit("shown"), F.lit("real"))).alias("queue")),
        ["store_id", "queue"],
    )
    sides = counted.groupBy("delivery_id").agg(
        *(F.max(F.when(F.col("queue") == q, F.col("periods"))).alias(name) for q, name in (("shown", "shown_waiting"), ("real", "really_waiting")))
    )
    return placed.join(sides, "delivery_id", "left").select("delivery_id", "employee_id", "sent_at", "store_id", "shown_waiting", "really_waiting")


def claimed_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current tickets with the employee who started them."""
    claims = tables(spark, tables_dir).chat_claims.dropDuplicates(["ticket_id"]).filter(F.col("employee_id").isNotNull())
    return tickets_at(spark, tables_dir).join(claims.select("ticket_id", "employee_id"), "ticket_id")


def account_sync_plan(spark: SparkSession, tables_dir: str, offset: int = LOGIN_OFFSET) -> DataFrame:
    """What must change so that every employee has exactly one account with the right login."""
    t = tables(spark, tables_dir)
    staff = t.employees.select("employee_id", login_text(F.col("employee_id"), offset).alias("_login"))
    accounts = t.users.select("user_id", "username", cleaned_login(F.col("username")).alias("_login"))
    shared = accounts.groupBy("_login").agg(F.count(F.lit(1)).alias("_accounts"))
    owned = staff.join(accounts, "_login", "left").join(shared, "_login", "left")
    needs = F.array_compact(
        F.array(
            F.when(F.col("user_id").isNull(), "create"),
            F.when(F.col("username") != F.col("_login"), "rename"),
            F.when(F.col("_accounts") > 1, "duplicate"),
        )
    )
    changes = owned.select(F.explode(needs).alias("action"), "employee_id", "user_id", "username")
    leavers = accounts.join(staff, "_login", "left_anti").select(
        F.lit("close").alias("action"), employee_of_login(F.col("_login"), offset).alias("employee_id"), "user_id", "username"
    )
    return changes.unionByName(leavers.filter(F.col("employee_id").isNotNull()))
