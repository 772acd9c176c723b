"""Data model: the seven operational tables, their declared schemas and the report settings.

Every report is a pure function from a :class:`Tables` bundle (plus parameters) to a DataFrame.
Nothing here triggers a Spark action.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Declared schemas of the operational tables. Ids are BIGINT, activation and cancellation are
# dates, ticket and work-order instants are timestamps without time zone, the rest is text.
SCHEMAS: dict[str, T.StructType] = {
    "customers": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("mobile_phone", T.StringType()),
        T.StructField("phone", T.StringType()),
    ]),
    "contracts": T.StructType([
        T.StructField("contract_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("activation_date", T.DateType()),
        T.StructField("kind", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("cancel_date", T.DateType()),
        T.StructField("neighborhood", T.StringType()),
    ]),
    "tickets": T.StructType([
        T.StructField("ticket_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("subject_id", T.LongType()),
        T.StructField("channel_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("protocol", T.StringType()),
    ]),
    "subjects": T.StructType([
        T.StructField("subject_id", T.LongType()),
        T.StructField("subject", T.StringType()),
    ]),
    "work_orders": T.StructType([
        T.StructField("work_order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("subject_id", T.LongType()),
        T.StructField("technician_id", T.LongType()),
        T.StructField("opened_at", T.TimestampNTZType()),
    ]),
    "employees": T.StructType([
        T.StructField("employee_id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]),
    "channels": T.StructType([
        T.StructField("channel_id", T.LongType()),
        T.StructField("channel", T.StringType()),
    ]),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Further tables that only some reports read: status changes of tickets, and what was sold.
DETAIL_SCHEMAS: dict[str, T.StructType] = {
    "ticket_status_log": T.StructType([
        T.StructField("change_id", T.LongType()),
        T.StructField("ticket_id", T.LongType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
    ]),
    "contract_terms": T.StructType([
        T.StructField("contract_id", T.LongType()),
        T.StructField("plan_id", T.LongType()),
        T.StructField("company_id", T.LongType()),
        T.StructField("monthly_price_cents", T.LongType()),
    ]),
    "plans": T.StructType([
        T.StructField("plan_id", T.LongType()),
        T.StructField("plan", T.StringType()),
    ]),
    "companies": T.StructType([
        T.StructField("company_id", T.LongType()),
        T.StructField("company", T.StringType()),
    ]),
}

# Column names of the operational database for each table, as (our name, source name). Used
# when reading straight from the source system, whose column names are Portuguese.
SOURCE_TABLES: dict[str, str] = {
    "customers": "cliente",
    "contracts": "cliente_contrato",
    "tickets": "su_ticket",
    "subjects": "su_oss_assunto",
    "work_orders": "su_oss_chamado",
    "employees": "funcionarios",
    "channels": "su_canal_atendimento",
}
SOURCE_COLUMNS: dict[str, dict[str, str]] = {
    "customers": {"customer_id": "id", "name": "razao", "mobile_phone": "telefone_celular",
                  "phone": "fone"},
    "contracts": {"contract_id": "id", "customer_id": "id_cliente",
                  "activation_date": "data_ativacao", "kind": "motivo_inclusao",
                  "status": "status", "cancel_date": "data_cancelamento",
                  "neighborhood": "bairro"},
    "tickets": {"ticket_id": "id", "customer_id": "id_cliente", "subject_id": "id_assunto",
                "channel_id": "id_canal_atendimento", "created_at": "data_criacao",
                "updated_at": "data_ultima_alteracao", "status": "status",
                "protocol": "protocolo"},
    "subjects": {"subject_id": "id", "subject": "assunto"},
    "work_orders": {"work_order_id": "id", "customer_id": "id_cliente",
                    "subject_id": "id_assunto", "technician_id": "id_tecnico",
                    "opened_at": "data_abertura"},
    "employees": {"employee_id": "id", "name": "funcionario"},
    "channels": {"channel_id": "id", "channel": "descricao"},
}


@dataclass(frozen=True)
class StoredFollowup:
    """Follow-up pairs and contract rollup of a range of activation dates, stored for several reports."""

    period: Period
    pairs: DataFrame
    rollup: DataFrame

    def covers(self, period: Period | None) -> bool:
        return (period is not None and period.start is not None
                and self.period.start <= period.start and period.end <= self.period.end)


@dataclass(frozen=True)
class Tables:
    """The seven tables a report reads. ``tickets`` may be raw (several versions per ticket)."""

    customers: DataFrame
    contracts: DataFrame
    tickets: DataFrame
    subjects: DataFrame
    work_orders: DataFrame
    employees: DataFrame
    channels: DataFrame
    # True when ``tickets`` already holds one current row per ticket (a merged ticket state).
    tickets_current: bool = False
    # Made from the tables above, so it doesn't outlast a replacement of any of them.
    followup: StoredFollowup | None = None

    def replace(self, **frames) -> "Tables":
        values = {name: getattr(self, name) for name in TABLE_NAMES}
        values["tickets_current"] = self.tickets_current
        values.update(frames)
        return Tables(**values)


# --- Constants of the reports ------------------------------------------------------------------

# Cohort windows the dashboard offers; anything else falls back to the first.
WINDOWS: tuple[int, ...] = (30, 60, 90)
DEFAULT_WINDOW = 30
# Tickets count as follow-up contact when opened in this many days from activation.
FOLLOWUP_DAYS = 30
# Weekly trend length in weeks for each window.
TREND_WEEKS: dict[int, int] = {30: 13, 60: 20, 90: 26}
# Churn looks back one year and only at contracts whose follow-up period has ended.
CHURN_LOOKBACK_DAYS = 365
MATURITY_DAYS = 30
# Work-order subject of the internal activation order that removes a contract from churn.
INTERNAL_ACTIVATION_SUBJECT = 313
# Sentinel the source system stores for "no cancellation date".
NO_DATE = dt.date(1, 1, 1)
PAGE_SIZE = 25

# Contract kinds in the cohort: installation and address move.
COHORT_KINDS: tuple[str, ...] = ("I", "M")
EXCLUDED_STATUS = "P"  # pending contracts
TEST_ACCOUNT_MARK = "TESTE"

# LIKE patterns (over folded text) of subjects that are internal scheduling, not contact.
EXCLUDED_SUBJECT_PATTERNS: tuple[str, ...] = (
    "%AGENDAMENTO%SERVI%",
    "%REAGENDAMENTO%SERVI%",
    "%FALTA DE INTERA%",
    "%ATRASO%AGENDA%",
    "%ATRASO%ROTA%",
)
# LIKE pattern (over folded text) of internet installation subjects.
INSTALLATION_SUBJECT_PATTERN = "%INSTALA%INTERNET%"

# Display labels of ticket status codes.
STATUS_LABELS: dict[str, str] = {
    "T": "Triagem",
    "C": "Cancelado",
    "F": "Finalizado",
    "EX": "Em Execução",
    "OSAB": "OS Aberta",
    "OSAG": "OS Agendada",
    "OSEX": "OS Execução",
}
# Display labels of contract kinds.
KIND_LABELS: dict[str, str] = {"I": "Instalação", "M": "Mud. Endereço"}
UNKNOWN_CHANNEL = "Não informado"

# Days to first contact: (upper bound inclusive, label); the last bucket takes the rest.
DELAY_BUCKETS: tuple[tuple[int | None, str], ...] = (
    (0, "Dia 0"),
    (3, "1–3 dias"),
    (7, "4–7 dias"),
    (14, "8–14 dias"),
    (21, "15–21 dias"),
    (None, "22–30 dias"),
)
# Whole hours to last update: (upper bound inclusive, label); the last bucket takes the rest.
DURATION_BUCKETS: tuple[tuple[int | None, str], ...] = (
    (4, "≤ 4h"),
    (24, "4–24h"),
    (72, "1–3 dias"),
    (168, "3–7 dias"),
    (None, "> 7 dias"),
)

# Headers of the spreadsheet export, in column order.
EXPORT_HEADERS: tuple[str, ...] = (
    "ID Contrato", "ID Cliente", "Cliente", "Telefone", "Ativação", "Tipo", "Total Tickets",
    "1º Contato", "Dias até 1º Contato",
)


def normalize_window(window_days: int | None) -> int:
    """Cohort windows are 30, 60 or 90 days; any other value means the default."""
    try:
        w = int(window_days) if window_days is not None else DEFAULT_WINDOW
    except (TypeError, ValueError):
        return DEFAULT_WINDOW
    return w if w in WINDOWS else DEFAULT_WINDOW


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class Period:
    """An inclusive range of activation dates."""

    start: dt.date | None
    end: dt.date


def current_period(as_of: dt.date, window_days: int) -> Period:
    return Period(as_of - dt.timedelta(days=window_days), as_of)


def previous_period(as_of: dt.date, window_days: int) -> Period:
    """``[as_of - 2W, as_of - W)``, i.e. inclusive up to the day before the current start."""
    return Period(as_of - dt.timedelta(days=2 * window_days),
                  as_of - dt.timedelta(days=window_days + 1))


def trend_period(as_of: dt.date, window_days: int) -> Period:
    weeks = TREND_WEEKS[normalize_window(window_days)]
    return Period(as_of - dt.timedelta(days=7 * weeks), as_of - dt.timedelta(days=MATURITY_DAYS))


def churn_period(as_of: dt.date) -> Period:
    return Period(as_of - dt.timedelta(days=CHURN_LOOKBACK_DAYS),
                  as_of - dt.timedelta(days=MATURITY_DAYS))


def matured_history(as_of: dt.date) -> Period:
    """Every activation up to ``as_of - 30`` days, with no lower bound."""
    return Period(None, as_of - dt.timedelta(days=MATURITY_DAYS))
