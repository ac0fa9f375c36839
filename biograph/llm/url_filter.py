"""Apply URL allowlists and blocklists with a sort-merge range join in native DataFrame operations.

Reversing the labels of ``www.example.com`` gives ``com.example.www.``, so a domain and all its
subdomains share a prefix, and all keys with a given prefix form an interval. These intervals are
nested or disjoint. A sweep line over the sorted interval endpoints and URLs maintains a stack of
active rules. The first sweep finds the listed domains that match each host, and the second finds
the longest matching path within each domain. Neither rules nor URLs need to fit on one machine.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biograph.llm.tables import store
from biograph.storage.scratch import materialize_with_cleanup

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ADDRESS_COLUMNS = ["host", "path"]
# Sorts after every valid UTF-8 byte, so appending it gives the upper bound of a prefix interval.
_INTERVAL_END = b"\xff"


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` in ``url`` to the next ``/``, ``?`` or ``#``, with A-Z
    lowercased, and the path continues up to ``?`` or ``#``. Both are empty for a null URL or one
    without ``://``. There is one row per row of ``pages``, whose other columns are ignored.

    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains if its path is a
    prefix of the URL path. Precedence goes to the longest combined host and path, then the longer
    host, then ``block`` over ``allow``. A null path is treated as empty, and a rule without a host
    or verdict is ignored. If no rule matches, ``rule`` is null and the verdict is ``default``.
    """
    url = F.make_valid_utf8(F.coalesce(F.col("url").cast("string"), F.lit("")))
    addresses = pages.select(
        "page_id",
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    verdicts = materialize_with_cleanup(
        _resolve_rules, addresses.select(*_ADDRESS_COLUMNS).distinct(), rules
    )
    return addresses.join(verdicts, _ADDRESS_COLUMNS, "left").select(
        "page_id",
        *_ADDRESS_COLUMNS,
        "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )


def match_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a ``stack`` column listing the prefixes that match each probe's ``key``, shortest first.

    ``prefixes`` has one string column. The stack is encoded as a bitset of prefix lengths: an
    interval's start sets its bit and its end clears it. Events are range-partitioned evenly, even
    within a skewed key, and each partition starts from the state carried over from earlier ones.
    """
    prefixes = prefixes.toDF("key").distinct()
    length = F.length("key")
    max_length = prefixes.agg(F.max(length)).first()[0] or 0
    bitset_cols = [f"bits_{i}" for i in range(max_length // 64 + 1)]
    length_bit = F.expr("shiftleft(1L, length(key) % 64)")
    start = F.col("key").cast("binary")
    endpoints = prefixes.select(
        F.explode(F.array(start, F.concat(start, F.lit(_INTERVAL_END)))).alias(
            "position"
        ),
        *(
            F.when(F.floor(length / 64) == i, length_bit).alias(name)
            for i, name in enumerate(bitset_cols)
        ),
    )
    events = probes.select(start.alias("position"), F.struct("*").alias("probe"))
    events = events.unionByName(endpoints, allowMissingColumns=True).fillna(
        0, bitset_cols
    )

    sort_keys = ["position", F.col("probe").isNotNull()]
    partitioned = events.repartitionByRange(*sort_keys, F.xxhash64("probe"))
    partitioned = store(partitioned.withColumn("range", F.spark_partition_id()))
    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    initial_states = (
        partitioned.groupBy("range")
        .agg(*(F.bit_xor(name).alias(name) for name in bitset_cols))
        .select(
            "range",
            *(
                F.bit_xor(name).over(preceding_window).alias(name)
                for name in bitset_cols
            ),
        )
    )
    # Each partition's initial state is an extra event that sorts first because its position is null.
    running_window = Window.partitionBy("range").orderBy(*sort_keys)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    active_bitset = F.array(
        *(F.bit_xor(name).over(running_window) for name in bitset_cols)
    ).alias("active")
    event_states = partitioned.unionByName(
        initial_states, allowMissingColumns=True
    ).select("probe", active_bitset)

    def is_active(prefix_length: Column) -> Column:
        return (
            F.bit_get(
                F.get("active", F.shiftright(prefix_length, 6)), prefix_length % 64
            )
            == 1
        )

    active_lengths = F.filter(F.sequence(F.lit(0), F.length("probe.key")), is_active)
    stack = F.transform(
        active_lengths, lambda prefix_length: F.left(F.col("probe.key"), prefix_length)
    )
    return event_states.dropna(subset="probe").select("probe.*", stack.alias("stack"))


def _resolve_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``verdict`` for each address with a match."""
    rules = rules.select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    rules = store(
        rules.filter(F.col("host").rlike(r"\A[^/]+\z") & F.col("verdict").isNotNull())
        .groupBy(*_ADDRESS_COLUMNS)
        .agg(F.max("verdict").alias("verdict"))
        .select(
            _reversed_host().alias("domain"),
            F.concat_ws("/", _reversed_host(), "path").alias("key"),
            F.concat(*_ADDRESS_COLUMNS).alias("rule"),
            "verdict",
        )
    )
    host_matches = match_prefixes(
        addresses.withColumn("key", _reversed_host()), rules.select("domain")
    )
    path_probes = host_matches.select(
        *_ADDRESS_COLUMNS, F.explode("stack").alias("domain")
    )
    path_probes = path_probes.withColumn("key", F.concat_ws("/", "domain", "path"))
    path_matches = match_prefixes(store(path_probes), rules.select("key"))
    precedence = F.struct(F.length("rule"), F.length("domain"))
    return (
        path_matches.withColumn("key", F.try_element_at("stack", F.lit(-1)))
        .join(rules.drop("domain"), "key")
        .groupBy(*_ADDRESS_COLUMNS)
        .agg(F.max_by(F.struct("rule", "verdict"), precedence).alias("winner"))
        .select(*_ADDRESS_COLUMNS, "winner.*")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _reversed_host() -> Column:
    return F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit("."))
