"""Table layouts and entity specifications of the card-operation warehouse.

The wide daily operation extract is split into five stored entities. Each
entity is described once, as data, so that every operator (latest row per
key, change detection, merge, replay) is written once and driven by the
spec instead of being repeated per table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Operation results the fraud rules compare against, exactly as they appear
# in the extract: "success" and "declined".
SUCCESS = "Успешно"
DECLINED = "Отказ"

# Fraud types of the report: id and the label stored in the report rows.
FRAUD_TYPES = {
    1: "Совершение операции при просроченном или заблокированном паспорте",
    2: "Совершение операции при недействующем договоре",
    3: "Совершение операций в разных городах в течение одного часа",
    4: "Попытка подбора суммы",
}

# File-name prefixes of the two daily extracts in the landing folder.
BLACKLIST_PREFIX = "passports_blacklist_"
TRANSACTIONS_PREFIX = "transactions_"

STR = T.StringType()
DATE = T.DateType()
TS = T.TimestampNTZType()
AMOUNT = T.DecimalType(18, 2)
INT = T.IntegerType()

# The twenty columns of the operation extract with their fixed types; ids,
# card, account, passport and phone numbers stay strings so that leading
# zeros and formatting survive.
TRANSACTION_EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("trans_id", STR),
        T.StructField("date", TS),
        T.StructField("card", STR),
        T.StructField("account", STR),
        T.StructField("account_valid_to", DATE),
        T.StructField("client", STR),
        T.StructField("last_name", STR),
        T.StructField("first_name", STR),
        T.StructField("patronymic", STR),
        T.StructField("date_of_birth", DATE),
        T.StructField("passport", STR),
        T.StructField("passport_valid_to", DATE),
        T.StructField("phone", STR),
        T.StructField("oper_type", STR),
        T.StructField("amount", AMOUNT),
        T.StructField("oper_result", STR),
        T.StructField("terminal", STR),
        T.StructField("terminal_type", STR),
        T.StructField("city", STR),
        T.StructField("address", STR),
    ]
)

BLACKLIST_EXTRACT_SCHEMA = T.StructType(
    [T.StructField("passport", STR), T.StructField("start_dt", TS)]
)

AUDIT_FIELDS = [
    T.StructField("create_dt", TS),
    T.StructField("update_dt", TS),
    T.StructField("deleted_flg", INT),
]

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("event_dt", TS),
        T.StructField("passport", STR),
        T.StructField("fio", STR),
        T.StructField("phone", STR),
        T.StructField("event_type", STR),
        T.StructField("report_dt", TS),
    ]
)
REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]

BLACKLIST_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("passport_num", STR),
        T.StructField("entry_dt", DATE),
        T.StructField("create_dt", TS),
        T.StructField("update_dt", TS),
    ]
)

HIT_SCHEMA = T.StructType(
    [
        T.StructField("batch_date", DATE),
        T.StructField("event_dt", TS),
        T.StructField("client", STR),
        T.StructField("rule", INT),
    ]
)


@dataclass(frozen=True)
class Entity:
    """One stored entity: its key and tracked attributes.

    ``key`` and ``attrs`` name the stored columns; ``source_key`` and the
    second item of each attribute pair name the extract columns they are
    taken from.
    """

    name: str
    key: str
    source_key: str
    attrs: tuple[tuple[str, str, T.DataType], ...]

    @property
    def attr_names(self) -> list[str]:
        return [a for a, _, _ in self.attrs]

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.attr_names]

    @property
    def table_columns(self) -> list[str]:
        return [*self.columns, "create_dt", "update_dt", "deleted_flg"]

    @property
    def schema(self) -> T.StructType:
        fields = [T.StructField(self.key, STR)]
        fields += [T.StructField(a, t) for a, _, t in self.attrs]
        return T.StructType(fields + AUDIT_FIELDS)


TERMINALS = Entity(
    "terminals",
    "terminal_id",
    "terminal",
    (
        ("terminal_type", "terminal_type", STR),
        ("terminal_city", "city", STR),
        ("terminal_address", "address", STR),
    ),
)
CARDS = Entity("cards", "card_num", "card", (("account_num", "account", STR),))
ACCOUNTS = Entity(
    "accounts",
    "account_num",
    "account",
    (("valid_to", "account_valid_to", DATE), ("client", "client", STR)),
)
CLIENTS = Entity(
    "clients",
    "client_id",
    "client",
    (
        ("last_name", "last_name", STR),
        ("first_name", "first_name", STR),
        ("patronymic", "patronymic", STR),
        ("date_of_birth", "date_of_birth", DATE),
        ("passport_num", "passport", STR),
        ("passport_valid_to", "passport_valid_to", DATE),
        ("phone", "phone", STR),
    ),
)
TRANSACTIONS = Entity(
    "transactions",
    "trans_id",
    "trans_id",
    (
        ("trans_date", "date", TS),
        ("card_num", "card", STR),
        ("oper_type", "oper_type", STR),
        ("amt", "amount", AMOUNT),
        ("oper_result", "oper_result", STR),
        ("terminal", "terminal", STR),
    ),
)

# Load order of the entities inside one daily run.
ENTITIES = (TERMINALS, CARDS, ACCOUNTS, CLIENTS, TRANSACTIONS)
ENTITY_BY_NAME = {e.name: e for e in ENTITIES}

# Stored state tables that hold each entity before the first extract; the
# transactions table starts empty.
STATE_TABLES = {
    "terminals": "terminal_state",
    "cards": "card_state",
    "accounts": "account_state",
    "clients": "client_state",
}
