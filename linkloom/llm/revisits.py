"""Resolve not-modified WARC revisit records to their original full responses.

A crawler that receives "304 Not Modified" stores no payload. The payload comes from the latest
earlier full response for the same URL, provided that their validators match. The revisit's headers
then update the stored headers, as in an HTTP cache (RFC 9111, sections 3.2 and 4.3.4).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring_index,
    trim,
    when,
    xxhash64,
)

from linkloom.functions.aggregates import max_or_zero
from linkloom.llm.frames import plan_key_split, materialize_and_free_shuffle
from linkloom.llm.warc import get_header
from linkloom.plans.bloom import BloomFilter
from linkloom.plans.ordering import OrderedRows
from linkloom.plans.sizing import ORDINARY_ROW_BYTES

NOT_MODIFIED_PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"

# Headers a 304 response must not update: they describe the stored payload or are hop-by-hop.
PROTECTED_HEADERS = (
    "content-encoding",
    "content-length",
    "content-range",
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

_TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"
_ORIGIN_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*"


def canonicalize_url(url: Column) -> Column:
    """Lowercase the scheme and host, default the path to "/" and sort the query parameters.

    The fragment, user information, default port and tracking parameters are dropped.
    """
    without_fragment = substring_index(trim(url), "#", 1)
    base_url = substring_index(without_fragment, "?", 1)
    origin = regexp_replace(
        lower(regexp_extract(base_url, _ORIGIN_PATTERN, 0)), "(?<=://).*@", ""
    )
    origin = regexp_replace(origin, r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    path = regexp_replace(base_url, f"{_ORIGIN_PATTERN}/?", "/")
    parameters = F.filter(
        split(regexp_extract(without_fragment, r"\?(.*)", 1), "&"),
        lambda parameter: (parameter != "")
        & ~parameter.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    query = concat(lit("?"), array_join(sort_array(parameters), "&"))
    return concat(origin, path, regexp_replace(query, r"^\?$", ""))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in ``records``, which follow ``warc.RECORD_SCHEMA``.

    Each row has the revisit's ``record_id``, canonical ``url`` and ``date``, plus ``response_id``
    and ``response_date`` from the latest strictly earlier, untruncated status-200 response. Ties on
    date are broken by the highest record id. The ``outcome`` is one of:

    - ``resolved``: the only outcome that populates the merged ``headers`` and the ``payload``;
    - ``validator_mismatch``: the ETags differ (or the Last-Modified dates, if an ETag is missing);
    - ``unverifiable``: the revisit has a validator type that the response lacks;
    - ``no_earlier_response``;
    - ``malformed``: the revisit has no URL or no date.

    Responses missing a URL or date are never matched. Duplicate records count once, null headers
    are treated as empty, extra columns are ignored, and empty input produces empty output. Only
    metadata is sorted, using range partitioning to spread a skewed URL across tasks. Revisits of a
    single response are also spread across tasks. Payloads are shuffled once, and nearly all that no
    revisit needs are filtered out first.
    """
    is_response = expr(
        "record_type = 'response' AND status = 200 AND truncated IS NOT TRUE"
    )
    is_not_modified = col("profile").endswith("/server-not-modified") | (
        col("status") == 304
    )
    content_hash = xxhash64("record_type", "target_uri", "date", "headers", "payload")
    key = struct(
        xxhash64("record_id").alias("id"), content_hash.alias("content")
    ).alias("key")
    metadata_cols = ("record_id", "target_uri", "date", "headers")
    events = materialize_and_free_shuffle(
        records.where(is_response | (col("record_type") == "revisit") & is_not_modified)
        .select(
            key,
            is_response.alias("full"),
            *metadata_cols,
            octet_length("payload").alias("bytes"),
        )
        .groupBy("key", "full", *metadata_cols, "bytes")
        .agg(count("*").alias("copies"))
        .withColumn("url", canonicalize_url(nullif(trim("target_uri"), lit(""))))
        .withColumn("headers", coalesce("headers", array()))
        .drop("target_uri"),
        repeated=count_if(col("full") & (col("copies") > 1)),
        payload_bytes=avg(when(col("full"), col("bytes"))),
    )
    has_url_and_date = isnotnull("url") & isnotnull("date")
    candidate = when(
        col("full") & has_url_and_date, struct("date", "record_id", "key", "headers")
    )
    ordered = OrderedRows.of(events.df, ["url"], ["date", "full", "key"])
    revisits = ordered.max_before(latest=candidate).df.where("NOT full")
    outcome = (
        when(~has_url_and_date, "malformed")
        .when(isnull("latest"), "no_earlier_response")
        .otherwise(_validators_match(col("latest.headers"), col("headers")))
    )
    is_resolved = col("outcome") == "resolved"
    classified = revisits.withColumn("outcome", outcome).select(
        # An unresolved revisit keeps its own key, which matches no payload and avoids join skew.
        when(is_resolved, col("latest.key")).otherwise(col("key")).alias("key"),
        "record_id",
        "url",
        "date",
        "outcome",
        col("latest.record_id").alias("response_id"),
        col("latest.date").alias("response_date"),
        when(is_resolved, _merged(col("latest.headers"), col("headers"))).alias(
            "headers"
        ),
    )
    classified = materialize_and_free_shuffle(classified)
    events.discard()
    key_counts = classified.df.groupBy("key").agg(count("*").alias("left_rows"))
    lookup_keys = materialize_and_free_shuffle(
        key_counts, peak=max_or_zero("left_rows")
    )
    # Match the key type exactly: even a nullability difference adds a cast and an extra shuffle.
    join_key = key.cast(classified.df.schema["key"].dataType).alias("key")
    payloads = records.where(is_response).select(join_key, "payload")
    payloads = BloomFilter(lookup_keys.df.select("key"), lookup_keys.rows).sift(
        payloads
    )
    if events.metrics["repeated"]:
        payloads = payloads.distinct()
    row_weight = 1 + (events.metrics["payload_bytes"] or 0) / ORDINARY_ROW_BYTES
    split_plan = plan_key_split(lookup_keys, ["key"], classified.rows, row_weight)
    return split_plan.join(classified.df, payloads, "left").drop("key")


def _validators_match(stored_headers: Column, new_headers: Column) -> Column:
    """Return the validation outcome. A strong ETag must match exactly, a weak one only by value."""
    old_etag = get_header(stored_headers, "etag")
    new_etag = get_header(new_headers, "etag")
    old_date = get_header(stored_headers, "last-modified")
    new_date = get_header(new_headers, "last-modified")
    etags_match = (new_etag == old_etag) | (new_etag == concat(lit("W/"), old_etag))
    is_match = coalesce(etags_match, new_date == old_date)
    return (
        when(is_match | isnull(new_etag) & isnull(new_date), "resolved")
        .when(~is_match, "validator_mismatch")
        .otherwise("unverifiable")
    )


def _merged(stored_headers: Column, new_headers: Column) -> Column:
    """Return the stored headers that are not overridden, followed by the permitted new headers."""
    hop_by_hop = split(
        lower(coalesce(get_header(new_headers, "connection"), lit(""))), r"[\s,]+"
    )

    def is_updatable(header: Column) -> Column:
        name = lower(header["name"])
        return ~name.isin(*PROTECTED_HEADERS) & ~array_contains(hop_by_hop, name)

    def should_keep(header: Column) -> Column:
        name = lower(header["name"])
        has_update = exists(
            new_headers, lambda new: lower(new["name"]).eqNullSafe(name)
        )
        return ~(has_update & is_updatable(header))

    return concat(
        F.filter(stored_headers, should_keep), F.filter(new_headers, is_updatable)
    )
