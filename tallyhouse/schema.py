"""The platform's table schemas, constraints and accepted values."""

from __future__ import annotations

from dataclasses import dataclass

AMOUNT_TYPE = "decimal(18,2)"
RATE_TYPE = "decimal(18,6)"
USD = "decimal(25,2)"
TOTAL_TYPE = "decimal(38,2)"

DEPOSIT = "deposit"
WITHDRAWAL = "withdrawal"
BET = "bet"

# Accepted business values. Other values are still loaded, but fail the data quality checks.
COUNTRIES = ("DE", "FR", "IN", "RU", "UK", "US")
REGISTRATION_TYPES = ("premium", "standard", "vip")
CURRENCIES = ("USD", "EUR", "GBP", "RUB")


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` is in code points; ``parent`` names the table whose id it references."""

    name: str
    type: str
    max_length: int | None = None
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition with its fields in file order. Transaction tables also have a ``kind``."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ("id",)
    kind: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def date_column(self) -> str | None:
        return next((field.name for field in self.fields if field.type == "date"), None)

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"


_ID = Field("id", "bigint")
_PLAYER_ID = Field("player_id", "bigint", parent="players")
_PROVIDER_ID = Field("provider_id", "bigint", parent="providers_map")
_GAME_ID = Field("game_id", "bigint", parent="games_map")
_AMOUNT = Field("amount", AMOUNT_TYPE)
_CURRENCY = Field("currency", "string", max_length=3)

PROVIDERS_MAP = Table(
    "providers_map", (_ID, Field("provider_name", "string", max_length=100))
)
GAMES_MAP = Table(
    "games_map", (_ID, Field("game_name", "string", max_length=100), _PROVIDER_ID)
)
PLAYERS = Table(
    "players",
    (
        _ID,
        Field("registration_date", "date"),
        Field("registration_type", "string", max_length=20),
        Field("country", "string", max_length=2),
    ),
)
CURRENCY_RATES = Table(
    "currency_rates",
    (Field("date", "date"), _CURRENCY, Field("rate_to_usd", RATE_TYPE)),
    key=("date", "currency"),
)
DEPOSITS = Table(
    "deposits",
    (_ID, _PLAYER_ID, Field("deposit_date", "date"), _PROVIDER_ID, _AMOUNT, _CURRENCY),
    kind=DEPOSIT,
)
WITHDRAWALS = Table(
    "withdrawals",
    (
        _ID,
        _PLAYER_ID,
        Field("withdrawal_date", "date"),
        _PROVIDER_ID,
        _AMOUNT,
        _CURRENCY,
    ),
    kind=WITHDRAWAL,
)
# Bets are stored under the name "games"; the game catalogue is "games_map".
BETS = Table(
    "games",
    (
        _ID,
        _PLAYER_ID,
        Field("game_date", "date"),
        _AMOUNT,
        _CURRENCY,
        _PROVIDER_ID,
        _GAME_ID,
    ),
    kind=BET,
)

TRANSACTION_TABLES = (DEPOSITS, WITHDRAWALS, BETS)
KINDS = (DEPOSIT, WITHDRAWAL, BET)
RAW_TABLES = (PROVIDERS_MAP, GAMES_MAP, PLAYERS, CURRENCY_RATES, *TRANSACTION_TABLES)
PARENT_TABLES = (PLAYERS, PROVIDERS_MAP, GAMES_MAP)
FOREIGN_KEYS = (_PLAYER_ID, _PROVIDER_ID, _GAME_ID)

# Tables in topological order: foreign keys only reference tables in earlier levels.
DEPENDENCY_LEVELS = (
    (PROVIDERS_MAP, PLAYERS, CURRENCY_RATES),
    (GAMES_MAP,),
    TRANSACTION_TABLES,
)

# Auxiliary tables reference the raw tables but are not loaded from deliveries or feeds. Payouts use the bet's currency.
PAYOUTS = Table(
    "payouts", (_ID, Field("bet_id", "bigint"), Field("payout_date", "date"), _AMOUNT)
)
ERASURE_REQUESTS = Table(
    "erasure_requests",
    (Field("request_id", "bigint"), _PLAYER_ID, Field("requested_at", "timestamp_ntz")),
    key=("request_id",),
)

# Feeds contain typed but unvalidated rows. Their key is the business key, which may have duplicates.
_ARRIVAL_FIELDS = (Field("seq_no", "bigint"), Field("received_at", "timestamp_ntz"))
_TRANSACTION_FIELDS = (
    Field("kind", "string"),
    _ID,
    _PLAYER_ID,
    Field("txn_date", "date"),
    _PROVIDER_ID,
    _AMOUNT,
    _CURRENCY,
    _GAME_ID,
)
TRANSACTION_COLUMNS = [field.name for field in _TRANSACTION_FIELDS]

TXN_FEED = Table("txn_feed", _ARRIVAL_FIELDS + _TRANSACTION_FIELDS, key=("id", "kind"))
PLAYER_FEED = Table("player_feed", _ARRIVAL_FIELDS + PLAYERS.fields)
RATE_FEED = Table(
    "rate_feed", _ARRIVAL_FIELDS + CURRENCY_RATES.fields, key=CURRENCY_RATES.key
)

# The archive of CSV deliveries: one row per record of every delivered file.
CSV_RECORDS = Table(
    "csv_records",
    (
        Field("record_id", "bigint"),
        Field("delivery_date", "date"),
        Field("file_name", "string"),
        Field("raw_text", "string"),
    ),
    key=("record_id",),
)
