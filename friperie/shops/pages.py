"""Parse the four response formats of the shop index and track pagination within each run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    bool_or,
    coalesce,
    col,
    count_if,
    json_object_keys,
    lit,
    ltrim,
    struct,
    substring,
    when,
)

from friperie.functions.expressions import let
from friperie.functions.payloads import parse_payload
from friperie.operators.paging import latest_fetches, mark_read_pages
from friperie.operators.reshape import evaluate_once

RUN_KEY = ("run_id", "brand_name")
FETCH_COLUMNS = (
    *RUN_KEY,
    "page_no",
    "page_id",
    "page_limit",
    "fetched_at",
    "doc_count",
)

_ID_ONLY_SCHEMA = "struct<id:bigint>"


def with_envelope(
    pages: DataFrame, document_schema: str = _ID_ONLY_SCHEMA
) -> DataFrame:
    """Add `shape`, `documents` (parsed with `document_schema`) and `total` to every page.

    A response is `{"results": [...], "total": n}`, `{"hits": [...], "estimatedTotalHits": n}`, a
    bare 'list' of documents or a single bare 'object'. Anything else is marked 'failed', with null
    `documents`.
    """
    array_schema = f"array<{document_schema}>"
    envelope_fields = f"results:{array_schema},total:bigint,hits:{array_schema},estimatedTotalHits:bigint"

    def build_envelope(
        shape: str, documents: Column, total: Column | None = None
    ) -> Column:
        total = lit(total).cast("bigint")
        return struct(
            lit(shape).alias("shape"),
            documents.alias("documents"),
            total.alias("total"),
        )

    def normalize_body(body: Column) -> Column:
        def has_key(key: str) -> Column:
            return body[key].isNotNull() | array_contains(
                json_object_keys("payload"), key
            )

        single_document = array(parse_payload("payload", document_schema))
        return (
            when(body.isNull(), None)
            .when(
                has_key("results"),
                build_envelope("results", body["results"], body["total"]),
            )
            .when(
                has_key("hits"),
                build_envelope("hits", body["hits"], body["estimatedTotalHits"]),
            )
            .otherwise(build_envelope("object", single_document))
        )

    is_list = substring(ltrim("payload", lit(" \t\r\n")), 1, 1) == "["
    envelope = (
        when(~col("http_status").eqNullSafe(200), None)
        .when(is_list, build_envelope("list", parse_payload("payload", array_schema)))
        .otherwise(
            let(parse_payload("payload", f"struct<{envelope_fields}>"), normalize_body)
        )
    )
    documents = col("_read.documents")
    return evaluate_once(pages, "_read", envelope).select(
        *pages.columns,
        when(documents.isNull(), "failed").otherwise(col("_read.shape")).alias("shape"),
        documents.alias("documents"),
        when(
            documents.isNotNull(), coalesce("_read.total", array_size(documents))
        ).alias("total"),
    )


def parse_pages(pages: DataFrame, document_schema: str = _ID_ONLY_SCHEMA) -> DataFrame:
    """Return each page's `FETCH_COLUMNS` and parsed `documents`, dropping the raw payload."""
    parsed = with_envelope(pages, document_schema).withColumn(
        "doc_count", array_size("documents")
    )
    return parsed.select(*FETCH_COLUMNS, "documents")


def assemble_pages(parsed: DataFrame) -> DataFrame:
    """Return metadata for each page's latest fetch, with `doc_count`, `is_short` and `is_read`.

    A run reads from page 0 and stops before a failed page or after a short page (one with fewer
    than `page_limit` documents).
    """
    metadata = parsed.select(
        *FETCH_COLUMNS, (col("doc_count") < col("page_limit")).alias("is_short")
    )
    is_valid = col("doc_count").isNotNull()
    return mark_read_pages(
        latest_fetches(metadata, RUN_KEY),
        RUN_KEY,
        is_valid,
        col("is_short"),
        first_page=0,
    )


def run_outcomes(run_pages: DataFrame) -> DataFrame:
    """Classify each run as 'complete', 'partial' or 'failed', with page and product counts."""
    is_read = col("is_read")
    product_count = F.sum(when(is_read, col("doc_count")).otherwise(0))
    outcome = when(bool_or(is_read & col("is_short")), "complete")
    return run_pages.groupBy(*RUN_KEY).agg(
        outcome.when(product_count > 0, "partial").otherwise("failed").alias("outcome"),
        count_if(is_read).alias("pages_read"),
        product_count.alias("product_count"),
        count_if(~is_read).alias("pages_ignored"),
    )
