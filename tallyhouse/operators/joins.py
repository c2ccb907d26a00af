"""Joins between large, skewed tables and tables with unique join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.bits import (
    bitmap_bit_mask,
    is_integral_column,
    bitmap_word_index,
)
from tallyhouse.operators.frames import get_shuffle_partitions
from tallyhouse.sources.storage import materialize

SAMPLES_PER_PARTITION = 16
MAX_SAMPLES = 100_000
MIN_ROWS_PER_SALT = 1_000
# Maximum number of Bloom filter rows (three integers each), regardless of the number of keys.
FILTER_SLOTS = 1 << 20
MAX_DUPLICATE_BITMAP_WORDS = 1 << 21


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether Spark's size estimate of ``table`` is within the session's broadcast threshold."""
    size_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        size_bytes
        <= table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def lookup_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a table with unique keys, using a broadcast join if it fits and a salted join otherwise.

    ``how`` is inner, left, left_semi or left_anti. If only totals are needed, it is cheaper to
    aggregate ``df`` by the join key and then use a plain join.
    """
    if fits_broadcast(table):
        return df.join(F.broadcast(table), list(on), how)
    return salted_join(df, table, on, how)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    min_rows_per_salt: int = MIN_ROWS_PER_SALT,
) -> DataFrame:
    """Run a shuffle join, salting the hot keys of ``df`` to spread them across tasks.

    The row count is divided into equal-sized buckets, several per shuffle partition. A key that spans multiple
    buckets gets one salt per bucket, and only those keys' rows in ``table`` are replicated. There are fewer hot
    keys than buckets, so ``MAX_SAMPLES`` bounds the broadcast size.
    """
    on = list(on)
    bucket_count = min(
        SAMPLES_PER_PARTITION * get_shuffle_partitions(df.sparkSession), MAX_SAMPLES
    )
    key_counts = df.groupBy(*on).count()
    rows_per_salt = key_counts.agg(
        F.greatest(F.sum("count") / bucket_count, F.lit(min_rows_per_salt))
    ).scalar()
    salt_count = F.ceil(F.col("count") / rows_per_salt).alias("_salts")
    hot_keys = key_counts.select(F.struct(*on).alias("_busy_key"), salt_count).filter(
        "_salts > 1"
    )
    hot_keys_arrow = hot_keys.toArrow()
    if not len(hot_keys_arrow):
        return df.join(table, on, how)
    hot_keys = F.broadcast(
        df.sparkSession.createDataFrame(hot_keys_arrow, hot_keys.schema)
    )

    def with_salt_count(side: DataFrame) -> DataFrame:
        # Struct equality is null-safe, so null keys are salted like any other key.
        joined = side.join(hot_keys, F.struct(*on) == F.col("_busy_key"), "left")
        return joined.select(
            *side.columns, F.coalesce("_salts", F.lit(1)).alias("_salts")
        )

    left = with_salt_count(df).withColumn(
        "_salt", F.pmod(F.xxhash64(*df.columns), "_salts")
    )
    right = with_salt_count(table).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return (
        left.drop("_salts")
        .join(right.drop("_salts"), [*on, "_salt"], how)
        .drop("_salt")
    )


def mark_unmatched(df: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add ``flag_col``, which is true for rows whose non-null key is missing from the single-column ``keys``.

    If ``keys`` is too large to broadcast, the missing keys are computed first. There are usually few of
    them, so the rows can still be flagged without being shuffled.
    """
    (key_col,) = keys.columns
    if fits_broadcast(keys):
        joined = df.join(
            F.broadcast(keys.withColumn(flag_col, F.lit(False))), key_col, "left"
        )
        return joined.withColumn(flag_col, F.coalesce(flag_col, F.isnotnull(key_col)))
    missing_keys = materialize(
        df.select(key_col).dropna().distinct().join(keys, key_col, "left_anti")
    )
    return lookup_join(
        df, missing_keys.withColumn(flag_col, F.lit(True)), [key_col], "left"
    ).fillna(False, flag_col)


def prefilter_by_batch_keys(
    stored: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Prefilter ``stored`` for a join with ``batch``, keeping at least the rows whose key is in the batch.

    The keys of a small batch are broadcast to filter the scan, so the stored table is not shuffled. A large
    batch uses a size-bounded Bloom filter instead, which allows false positives. The filter is smallest and
    most selective when the first key column is an integer ID.
    """
    batch_keys = batch.select(*key)
    if fits_broadcast(batch_keys):
        return stored.join(F.broadcast(batch_keys), list(key), "left_semi")
    return stored.join(*_build_bloom_filter(stored, batch_keys), "left_semi")


def prefilter_duplicate_keys(
    df: DataFrame, key: Sequence[str], max_words: int = MAX_DUPLICATE_BITMAP_WORDS
) -> DataFrame:
    """Return a superset of the rows with duplicate keys, shuffling only bitmap words.

    The first key column must be an integer ID. Rows with a null ID are not treated as duplicates.

    Within each 32-bit half-word, the sum of the bit masks minus their bitwise OR gives the IDs that occur twice.
    If an ID occurs more often, a carry makes the bit count too low, and the whole half-word passes the filter.
    The bitmap is broadcast; if it exceeds ``max_words``, it is hashed down to that size, which adds false positives.
    """
    id_col, *other_cols = key
    word_hash = F.xxhash64(bitmap_word_index(id_col), *other_cols)
    bit_mask = F.expr(f"shiftleft(1L, int({id_col} & 31))")
    half_words = df.groupBy(
        word_hash.alias("_word"), F.expr(f"int({id_col} & 32)").alias("_shift")
    ).agg(
        F.bit_or(bit_mask).alias("_seen"),
        (F.try_sum(bit_mask) - F.bit_or(bit_mask)).alias("_again"),
        F.count("*").alias("_count"),
    )
    candidate_bits = F.expr(
        "shiftleft(if(bit_count(_seen) + bit_count(_again) = _count, _again, _seen), _shift)"
    )
    bitmap = materialize(
        half_words.filter(candidate_bits != 0)
        .groupBy("_word")
        .agg(F.bit_or(candidate_bits).alias("_bits"))
    )
    if bitmap.count() > max_words:
        word_hash = F.pmod(word_hash, max_words)
        bitmap = bitmap.groupBy(F.pmod("_word", max_words).alias("_word")).agg(
            F.bit_or("_bits").alias("_bits")
        )
    join_condition = (word_hash == F.col("_word")) & (
        bitmap_bit_mask(id_col).bitwiseAND(F.col("_bits")) != 0
    )
    return df.join(F.broadcast(bitmap), join_condition, "left_semi")


def exclude_batch_keys(
    stored: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Anti-join ``stored`` against the much smaller ``batch``, shuffling only the rows that might match."""
    batch_keys = batch.select(*key)
    if fits_broadcast(batch_keys):
        return stored.join(F.broadcast(batch_keys), list(key), "left_anti")
    bloom_filter, might_contain = _build_bloom_filter(stored, batch_keys)
    false_positives = stored.join(bloom_filter, might_contain, "left_semi").join(
        batch_keys, list(key), "left_anti"
    )
    return false_positives.unionByName(
        stored.join(bloom_filter, might_contain, "left_anti")
    )


def anti_join_stored(
    batch: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``stored``. Keys in ``batch`` must be unique.

    The stored table is much larger than any batch. If neither side can be broadcast and the first key column
    is an integer ID, the stored IDs are packed into bitmap words before the shuffle.
    """
    if (stored_keys := _get_unpacked_keys(batch, stored, key)) is not None:
        return batch.join(stored_keys, list(key), "left_anti")
    return (
        _mark_existing_by_bitmap(batch, stored, key, "_known")
        .filter("NOT _known")
        .drop("_known")
    )


def mark_existing_keys(
    batch: DataFrame, stored: DataFrame, key: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true for rows of ``batch`` whose key exists in ``stored``.

    Both inputs must have unique keys. Uses the same join strategy as :func:`anti_join_stored`.
    """
    if (stored_keys := _get_unpacked_keys(batch, stored, key)) is not None:
        return batch.join(
            stored_keys.withColumn(flag_col, F.lit(True)), list(key), "left"
        ).fillna(False, flag_col)
    return _mark_existing_by_bitmap(batch, stored, key, flag_col)


def _build_bloom_filter(stored: DataFrame, keys: DataFrame) -> tuple[DataFrame, Column]:
    """Return a broadcast Bloom filter of ``keys`` and a join condition for ``stored`` with no false negatives.

    Adjacent IDs share a bitmap word and therefore a slot, which keeps the filter small. A fingerprint of three
    bits derived from the word's hash distinguishes nearly all words that collide in a slot.
    """
    id_col, *other_cols = keys.columns
    cast_keys = {
        name: F.col(name).try_cast(stored.schema[name].dataType)
        for name in keys.columns
    }
    if is_integral_column(stored, id_col) and is_integral_column(keys, id_col):
        word_hash = F.xxhash64(
            bitmap_word_index(id_col), *[cast_keys[name] for name in other_cols]
        )
        bit_mask = bitmap_bit_mask(id_col)
    else:
        word_hash = F.xxhash64(*cast_keys.values())
        bit_mask = _hash_bit(word_hash, 52)
    slot = F.pmod(word_hash, F.lit(FILTER_SLOTS))
    fingerprint = _hash_bit(word_hash, 58)
    fingerprint = fingerprint.bitwiseOR(_hash_bit(word_hash, 46)).bitwiseOR(
        _hash_bit(word_hash, 40)
    )
    bitmap = keys.groupBy(slot.alias("_slot")).agg(
        F.bit_or(bit_mask).alias("_members"), F.bit_or(fingerprint).alias("_owners")
    )
    is_set = (bit_mask.bitwiseAND(F.col("_members")) != 0) & (
        fingerprint.bitwiseAND(F.bitwise_not("_owners")) == 0
    )
    return F.broadcast(bitmap), (slot == F.col("_slot")) & is_set


def _hash_bit(hash_value: Column, bit_offset: int) -> Column:
    """Return a single-bit mask, positioned by the six hash bits starting at ``bit_offset``."""
    return F.call_function(
        "shiftleft",
        F.expr("1L"),
        F.shiftright(hash_value, bit_offset).bitwiseAND(63).cast("int"),
    )


def _get_unpacked_keys(
    batch: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame | None:
    """Return the stored keys to join with ``batch``, or None if they should be packed into a bitmap instead."""
    stored_keys = stored.select(*key)
    if fits_broadcast(stored_keys):
        return F.broadcast(stored_keys)
    if fits_broadcast(batch.select(*key)) or not is_integral_column(
        stored_keys, key[0]
    ):
        return prefilter_by_batch_keys(stored_keys, batch, key)
    return None


def _mark_existing_by_bitmap(
    batch: DataFrame, stored: DataFrame, key: Sequence[str], flag_col: str
) -> DataFrame:
    id_col, *other_cols = key
    bitmap = stored.groupBy(bitmap_word_index(id_col).alias("_word"), *other_cols).agg(
        F.bit_or(bitmap_bit_mask(id_col)).alias("_bits")
    )
    key_exists = (
        F.coalesce(bitmap_bit_mask(id_col).bitwiseAND(F.col("_bits")), F.lit(0)) != 0
    )
    joined = batch.withColumn("_word", bitmap_word_index(id_col)).join(
        bitmap, ["_word", *other_cols], "left"
    )
    return joined.select(*batch.columns, key_exists.alias(flag_col))
