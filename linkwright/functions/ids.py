"""Column expressions on record ids: source extraction and deterministic hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    lit,
    md5,
    pmod,
    substring,
    when,
    xxhash64,
)

from linkwright.defaults import NOISY_SOURCES


def source_from_id(record_id: str) -> Column:
    """Return the noisy source number from an id's prefix (``S2-``, ``S3-``), or null if no prefix matches."""
    return coalesce(
        *(
            when(col(record_id).startswith(f"S{source}-"), source)
            for source in NOISY_SOURCES
        )
    )


def digest(salt: str, *keys: str) -> Column:
    """Return the hex MD5 of ``salt:key:...``, a pseudorandom sort key that is stable across runs and retries."""
    return md5(concat_ws(":", lit(salt), *keys))


def percent_bucket(salt: str, *keys: str) -> Column:
    """Hash the salt and keys to a deterministic bucket from 0 to 99."""
    return (conv(substring(digest(salt, *keys), 1, 8), 16, 10).cast("long") % 100).cast(
        "int"
    )


def hash_bucket(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash the keys uniformly to a bucket from 0 to ``num_buckets - 1``."""
    return pmod(xxhash64(*keys), lit(num_buckets)).cast("int")
