"""A hand-built extract whose report results were worked out by hand.

Reporting date 2025-03-01 with a 30-day window: current cohort 2025-01-30..2025-03-01, previous
2024-12-31..2025-01-29, trend 2024-11-30..2025-01-30, churn 2024-03-01..2025-01-30. Names,
phones and tickets are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from cohortlens.model import SCHEMAS, Tables

AS_OF = dt.date(2025, 3, 1)
WINDOW = 30


def d(s: str | None) -> dt.date | None:
    return None if s is None else dt.date.fromisoformat(s)


def ts(s: str | None) -> dt.datetime | None:
    return None if s is None else dt.datetime.fromisoformat(s)


CUSTOMERS = [
    (1, "Ana", "901", "301"), (2, "João; Filho", "", "302"), (3, "Carla", None, None),
    (4, "Conta teste", "904", None), (5, None, "905", None),
    (6, "Davi", "906", None), (7, "Eva", "907", None), (8, "Fabio", "908", None),
]

CONTRACTS = [
    (101, 1, "2025-02-01", "I", "A", "0001-01-01", " Centro"),
    (102, 1, "2025-02-10", "M", "A", None, "centro"),
    (103, 2, "2025-01-30", "I", "A", "2025-02-20", "São José"),
    (104, 3, "2025-03-01", "I", "A", None, ""),
    (105, 4, "2025-02-05", "I", "A", None, "Sul"),
    (106, 5, "2025-02-05", "I", "A", None, "Sul"),
    (107, 6, "2025-01-29", "I", "A", None, "Norte"),
    (108, 7, "2024-12-30", "I", "A", "2024-12-30", "Norte"),
    (109, 8, "2024-12-31", "M", "A", "2025-01-15", "Norte"),
    (110, 3, "2024-10-01", "I", "P", "2024-11-01", "Sul"),
    (111, 3, "2025-03-02", "I", "A", None, "Sul"),
    (112, 3, "2025-02-15", "U", "A", None, "Sul"),
    (113, 1, "2025-02-01", "I", "A", None, "SAO JOSE"),
    (114, 3, "2025-02-15", "I", None, None, "Sul"),
    (115, 7, "2024-03-01", "I", "A", "0001-01-01", "Norte"),
]

TICKETS = [
    (1, 1, 1, 1, "2025-02-01 00:00:00", "2025-02-01 04:59:59", "F", "P1"),
    (2, 1, 2, 2, "2025-02-12 10:00:00", "2025-02-12 15:00:00", "F", "P2"),
    (3, 1, 15, 1, "2025-02-10 09:00:00", None, "T", "P3"),
    (4, 1, 1, 1, "2025-01-31 23:59:59", None, "T", "P4"),
    (5, 2, 1, None, "2025-02-28 23:59:59", "2025-02-28 23:30:00", "F", "P5"),
    (6, 2, 1, 1, "2025-03-01 00:00:00", None, "T", "P6"),
    (7, 3, None, 1, "2025-03-01 08:00:00", None, "T", "P7"),
    (8, 3, 21, 1, "2025-03-01 08:00:00", None, "T", "P8"),
    (9, 3, 20, 1, "2025-03-01 08:00:00", None, "T", "P9"),
    (10, 6, 3, 5, "2025-02-02 12:00:00", None, "X", "P10"),
    (11, 4, 1, 1, "2025-02-06 12:00:00", None, "T", "P11"),
    # Older versions and an exact repeat: the latest version above must win.
    (2, 1, 15, 2, "2025-02-12 10:00:00", "2025-02-12 11:00:00", "T", "P2"),
    (2, 1, 15, 2, "2025-02-12 10:00:00", None, "T", "P2"),
    (1, 1, 1, 1, "2025-02-01 00:00:00", "2025-02-01 04:59:59", "F", "P1"),
]

WORK_ORDERS = [
    (1, 1, 31, 1, "2025-02-09 09:00:00"),
    (2, 1, 32, 2, "2025-02-01 09:00:00"),
    (3, 1, 31, 0, "2025-02-10 09:00:00"),
    (4, 2, 31, 3, "2025-01-30 09:00:00"),
    (5, 8, 313, 1, "2024-12-31 15:00:00"),
]

EMPLOYEES = [(1, "Rui"), (2, "Lia"), (3, "Lia")]

SUBJECTS = [
    (1, "SEM CONEXÃO"), (2, "LENTIDÃO"), (3, "FINANCEIRO"), (4, "SENHA WIFI"), (5, "OSCILAÇÃO"),
    (6, "TROCA DE PLANO"), (7, "SEGUNDA VIA"), (8, "ROTEADOR"), (9, "CABO ROMPIDO"),
    (10, "DÚVIDA"), (11, "RECLAMAÇÃO"), (12, "TELEFONIA"), (13, "CADASTRO"), (14, "ELOGIO"),
    (15, "Agendamento de serviço"), (16, "REAGENDAMENTO DE SERVIÇO"),
    (17, "FALTA DE INTERAÇÃO"), (18, "ATRASO NA AGENDA"), (19, "Atraso de rota"), (20, None),
    (31, "INSTALACAO INTERNET"), (32, "Instalação de Internet"), (313, "OUTRO"),
]

CHANNELS = [(1, "Telefone"), (2, "Chat"), (3, "Email"), (4, None)]


def edge_tables(spark: SparkSession, **overrides) -> Tables:
    rows = {
        "customers": CUSTOMERS,
        "contracts": [(a, b, d(c), k, s, d(x), n) for a, b, c, k, s, x, n in CONTRACTS],
        "tickets": [(a, b, c, e, ts(f), ts(g), h, i) for a, b, c, e, f, g, h, i in TICKETS],
        "subjects": SUBJECTS,
        "work_orders": [(a, b, c, e, ts(f)) for a, b, c, e, f in WORK_ORDERS],
        "employees": EMPLOYEES,
        "channels": CHANNELS,
    }
    rows.update(overrides)
    return Tables(**{n: spark.createDataFrame(r, SCHEMAS[n]) for n, r in rows.items()})


def empty_tables(spark: SparkSession) -> Tables:
    return Tables(**{n: spark.createDataFrame([], s) for n, s in SCHEMAS.items()})
