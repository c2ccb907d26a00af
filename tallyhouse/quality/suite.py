"""The data quality checks that the models must pass before reports are written."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.frames import from_rows
from tallyhouse.plans.catalog import MART, build_models, staging_name
from tallyhouse.plans.marts import GRAIN, USD_TOTALS
from tallyhouse.quality.checks import (
    AcceptedValues,
    Check,
    CheckResult,
    Models,
    NonNegative,
    NotNull,
    Relationship,
    Unique,
    UniqueGrain,
    run_checks,
)
from tallyhouse.schema import (
    COUNTRIES,
    CURRENCIES,
    RAW_TABLES,
    REGISTRATION_TYPES,
    TRANSACTION_TABLES,
)
from tallyhouse.sources.warehouse import Warehouse

_ID_KEYED_MODELS = [staging_name(table) for table in RAW_TABLES if table.key == ("id",)]
_TRANSACTION_MODELS = [staging_name(table) for table in TRANSACTION_TABLES]

CHECKS: tuple[Check, ...] = (
    *[
        check_cls(model, "id")
        for model in _ID_KEYED_MODELS
        for check_cls in (NotNull, Unique)
    ],
    NotNull("stg_players", "country"),
    NotNull("stg_players", "registration_type"),
    NotNull("stg_currency_rates", "rate_to_usd"),
    *[NotNull(model, "amount_usd") for model in _TRANSACTION_MODELS],
    AcceptedValues("stg_players", "country", COUNTRIES),
    AcceptedValues("stg_players", "registration_type", REGISTRATION_TYPES),
    AcceptedValues("stg_currency_rates", "currency", CURRENCIES),
    AcceptedValues("stg_deposits", "currency", CURRENCIES),
    *[Relationship(model, "player_id", "stg_players") for model in _TRANSACTION_MODELS],
    Relationship("stg_games_map", "provider_id", "stg_providers_map"),
    Relationship("stg_deposits", "provider_id", "stg_providers_map"),
    Relationship("stg_games", "game_id", "stg_games_map"),
    *[NotNull(MART, column) for column in (*GRAIN, *USD_TOTALS)],
    *[NonNegative(MART, column) for column in USD_TOTALS],
    AcceptedValues(MART, "country", COUNTRIES),
    UniqueGrain(MART, ",".join(GRAIN)),
)

# For monitoring only: failures do not block the reports.
ADVISORY_CHECKS: tuple[Check, ...] = (
    UniqueGrain("stg_currency_rates", "date,currency"),
    NonNegative("stg_currency_rates", "rate_to_usd"),
    *[NonNegative(model, "amount") for model in _TRANSACTION_MODELS],
    *[
        AcceptedValues(model, "currency", CURRENCIES)
        for model in ("stg_withdrawals", "stg_games")
    ],
    *[
        Relationship(model, "provider_id", "stg_providers_map")
        for model in ("stg_withdrawals", "stg_games")
    ],
)


def failed_checks(
    models: Models, checks: Sequence[Check] = CHECKS
) -> list[CheckResult]:
    """Return the failed check results, used to gate downstream stages. Empty if all checks pass."""
    return [result for result in run_checks(models, checks) if not result.passed]


def quality_report(
    spark: SparkSession, data_dir: str, checks: Sequence[Check] = CHECKS
) -> DataFrame:
    """Report each check's failure count. Defaults to all 38 blocking checks on the staging models and the mart."""
    results = run_checks(build_models(Warehouse(spark, data_dir)), checks)
    ddl = "model string, column_name string, check_name string, failures bigint, passed boolean"
    return from_rows(spark, results, ddl)


def advisory_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nine non-blocking checks: rate key uniqueness, signs, and withdrawal and bet currencies and providers."""
    return quality_report(spark, data_dir, ADVISORY_CHECKS)
