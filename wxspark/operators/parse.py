"""Decode landed HTTP responses into typed rows, rejects and failures.

Every landed response ends in exactly one of three outputs:

* **parsed** - a successful status and a well-formed weather document, flattened
  to the 31 typed fields of :data:`wxspark.functions.json_fields.FIELDS`;
* **quarantined** - a successful status and a JSON object that fails a check,
  with the first failing check as ``reason`` (``section``, ``type`` or ``key``);
* **failed** - a transport error, an error status or a body that is not a JSON
  object, with ``kind`` and the error text with its API key redacted.

The body is parsed once per row on the JVM (``try_parse_json``), and every check
is a column expression, so decoding is a narrow, code-generated stage.  Landed
copies of a fetch are identical, so de-duplication by ``fetch_id`` happens after
decoding, on narrow rows, instead of shuffling whole bodies.
"""

from __future__ import annotations

from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxspark.functions.json_fields import (
    FIELDS,
    REQUIRED_OBJECTS,
    field_in,
    node,
    read_fields,
    section_in,
    typed_value,
    with_document,
)
from wxspark.functions.text import redact_appid

RESPONSE_ID_COLUMNS = ["fetch_id", "poll_id", "site_id", "requested_at"]

_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


@contextmanager
def last_duplicate_key_wins(spark: SparkSession):
    """Parse JSON keeping the last of repeated keys, as the service's clients do.

    Spark reads ``spark.sql.variant.allowDuplicateKeys`` whenever a plan holding
    ``try_parse_json`` is analysed again (for example inside a union), so the
    setting is switched on for the session and left on: a job that decodes
    responses needs it for every later action on its plans.
    """
    spark.conf.set(_DUPLICATE_KEYS_CONF, "true")
    yield


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols)


def _all(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, cols)


def decode_fields(raw: DataFrame) -> DataFrame:
    """Per landed row: ids, status, the 31 typed fields and the check flags.

    All fields are read in one pass per type instead of one per field, which keeps the
    generated code small enough to compile.  Copies of a fetch are still present; of the
    bodies only those of rejected documents are carried, so the others are never shuffled.
    """
    ids = [c for c in raw.columns if c != "body"]
    reads = {
        "_found": ("variant", [f for f in FIELDS if f.default is not None]),
        "_text": ("string", FIELDS),
        "_double": ("double", [f for f in FIELDS if f.type == "double"]),
    }
    with last_duplicate_key_wins(raw.sparkSession):
        d = F.col("_doc")
        staged = with_document(raw.withColumn("_body", F.col("body")), "_doc").select(
            *ids,
            "_body",
            d.isNotNull().alias("_is_obj"),
            node(d, "$.rain").isNotNull().alias("_has_rain"),
            *[read_fields(d, leaf, fields).alias(name) for name, (leaf, fields) in reads.items()],
        )
    sections = [section_in(F.col("_text"), p).isNotNull() for p in [*REQUIRED_OBJECTS, "$.weather[0]"]]
    sections_ok = _all([*sections, ~F.col("_has_rain") | section_in(F.col("_text"), "$.rain").isNotNull()])
    typed = []
    for f in FIELDS:
        found = field_in(F.col("_found"), f) if f.default is not None else None
        number = field_in(F.col("_double"), f) if f.type == "double" else None
        typed.append(typed_value(f, found, field_in(F.col("_text"), f), number))
    bad = _any([is_bad for _, is_bad in typed])
    fields = staged.select(
        *ids, "_body", "_is_obj", F.coalesce(sections_ok, F.lit(False)).alias("_sections_ok"),
        *[v.alias(f.name) for (v, _), f in zip(typed, FIELDS)], bad.alias("_type_error"),
    )
    rejected = _failure_kind().isNull() & _reject_reason().isNotNull()
    return fields.withColumn("body", F.when(rejected, F.col("_body"))).drop("_body")


def _failure_kind() -> Column:
    """Why a fetch failed; NULL if it did not."""
    return (
        F.when(F.col("http_status").isNull(), "transport")
        .when(~F.col("http_status").between(200, 399), "status")
        .when(~F.col("_is_obj"), "decode")
    )


def _reject_reason() -> Column:
    """The first check that a document fails; NULL if it passes all."""
    key_missing = _any([F.col(k).isNull() for k in ("latitude", "longitude", "dt")])
    return F.when(~F.col("_sections_ok"), "section").when(F.col("_type_error"), "type").when(key_missing, "key")


def distinct_fetches(decoded: DataFrame) -> DataFrame:
    """Keep one row per ``fetch_id`` (landed copies are identical).

    The rows are hash-partitioned by ``fetch_id`` first, so the de-duplicating
    aggregate runs after the shuffle instead of being fused into the wide
    decoding stage; copies are rare, so a map-side combine would save little.
    """
    return decoded.repartition("fetch_id").dropDuplicates(["fetch_id"])


def classify(fields: DataFrame) -> DataFrame:
    """Add ``kind``, ``reason``, ``message`` and ``outcome`` to decoded fields.

    Apply it after a shuffle (de-duplication), so that filters on ``outcome``
    are evaluated on materialised flags instead of being folded into decoding.
    """
    kind = _failure_kind()
    keep = [c for c in fields.columns if c not in ("error", "_is_obj", "_sections_ok", "_type_error")]
    out = fields.select(
        *keep,
        kind.alias("kind"),
        F.when(kind.isNull(), _reject_reason()).alias("reason"),
        redact_appid("error").alias("message"),
    )
    return out.withColumn(
        "outcome",
        F.when(F.col("kind").isNotNull(), "failed")
        .when(F.col("reason").isNotNull(), "rejected")
        .otherwise("ok"),
    )


def decode_responses(raw: DataFrame) -> DataFrame:
    """One row per distinct fetch with its outcome and, when parsed, its fields.

    Adds ``outcome`` (``ok``, ``rejected`` or ``failed``), ``kind`` (failures),
    ``reason`` (rejects) and ``message`` (redacted error text); ``body`` is NULL
    except for rejects.  Classification
    runs after the de-duplicating aggregate, so filters on ``outcome`` stay
    above it instead of being folded into the decoding stage.
    """
    return classify(distinct_fetches(decode_fields(raw)))


def parsed(decoded: DataFrame, *others: str) -> DataFrame:
    """Parsed rows of decoded responses: ids, the 31 fields and ``others``."""
    return decoded.filter(F.col("outcome") == "ok").select(*RESPONSE_ID_COLUMNS, *[f.name for f in FIELDS], *others)


def failures(decoded: DataFrame) -> DataFrame:
    """Failed fetches of decoded responses: ids, status, kind and redacted message."""
    return decoded.filter(F.col("outcome") == "failed").select(
        *RESPONSE_ID_COLUMNS, "http_status", "kind", "message"
    )


def quarantined(decoded: DataFrame) -> DataFrame:
    """Rejected documents of decoded responses with their reason and unchanged body."""
    rejected = (F.col("outcome") == "rejected") & F.col("fetch_id").isNotNull()
    return decoded.filter(rejected).select(*RESPONSE_ID_COLUMNS, "reason", "body")


def parse_responses(raw: DataFrame) -> DataFrame:
    """One typed row per distinct successful, well-formed response.

    Columns: ``fetch_id, poll_id, site_id, requested_at`` and the 31 fields,
    values as received (no unit conversion).
    """
    return parsed(decode_responses(raw))


def quarantine_responses(raw: DataFrame) -> DataFrame:
    """Successful responses whose document fails a check, with the first failing check."""
    return quarantined(decode_responses(raw))


def fetch_failures(raw: DataFrame) -> DataFrame:
    """Every failed fetch with its cause and a secret-free message."""
    return failures(decode_responses(raw))


def fetch_outcomes(raw: DataFrame) -> DataFrame:
    """One row per distinct fetch with its outcome, for health reports.

    Columns: ``fetch_id, poll_id, site_id, requested_at, landed_at, http_status,
    outcome``.
    """
    return decode_responses(raw).select(*RESPONSE_ID_COLUMNS, "landed_at", "http_status", "outcome")
