"""Ledger pagination, ordered by date descending and then id ascending."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from cuadre.functions.dates import date_desc_sort_key
from cuadre.operators.keyed import top_n_rows, join_lookup, union_by_name
from cuadre.operators.ordered import add_row_number, add_running_totals
from cuadre.storage import materialize

DEFAULT_FIRST_DAY = date(2024, 1, 1)
DEFAULT_LAST_DAY = date(2024, 12, 31)
DEFAULT_PAGE_SIZE = 25
MAX_PAGE_SIZE = 200

_MAX_TOP_K_PAGES = 10


def clamp_page_size(page_size: Column | int) -> Column:
    return least(greatest(lit(page_size), lit(1)), lit(MAX_PAGE_SIZE))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def page_count(row_count: Column, page_size: Column) -> Column:
    return integer_divide(row_count + page_size - 1, page_size)


def ledger_order() -> list[Column]:
    return [date_desc_sort_key("fecha"), col("id")]


def with_offsets(ledger: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add ``offset``, each transaction's 0-based position in pagination order."""
    return add_row_number(ledger, [], ledger_order(), "offset", row_count).withColumn(
        "offset", col("offset") - 1
    )


def paginate(ledger: DataFrame, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Add ``pagina`` (0-based), ``posicion`` (1-based), ``total_paginas`` and ``hay_siguiente`` to each transaction."""
    row_count = ledger.count()
    return _add_page_columns(with_offsets(ledger, row_count), row_count, page_size)


def get_page(
    ledger: DataFrame, page: int, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return one page of the ``paginate`` output. The first few pages use a top-k scan instead of a full sort."""
    row_count = ledger.count()
    if 0 <= page < _MAX_TOP_K_PAGES:
        top_df = top_n_rows(ledger, ledger_order(), (page + 1) * MAX_PAGE_SIZE)
        indexed_df = top_df.withColumn("offset", col("posicion") - 1)
    else:
        indexed_df = with_offsets(ledger, row_count)
    return _add_page_columns(indexed_df, row_count, page_size).filter(
        col("pagina") == page
    )


def _add_page_columns(
    indexed_df: DataFrame, row_count: int, page_size: int
) -> DataFrame:
    size = clamp_page_size(page_size)
    page = integer_divide(col("offset"), size)
    total_pages = page_count(lit(row_count).cast("bigint"), size)
    return indexed_df.withColumns(
        {
            "pagina": page,
            "posicion": (col("offset") % size + 1).cast("int"),
            "total_paginas": total_pages,
            "hay_siguiente": page + 1 < total_pages,
        }
    )


def build_page_responses(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return totals and the page's ``ids`` for a batch of requests (``desde``, ``hasta``, ``pagina``, ``tamano``).

    Any date range maps to a contiguous offset range in pagination order. The ledger is therefore numbered once, and
    daily counts convert each request to two offsets, which avoids joining a request to every row in its date range.
    """
    ledger = ledger.filter("fecha IS NOT NULL").select("id", "fecha")
    requests = requests.withColumn("tamano", clamp_page_size(col("tamano")))

    request_dates = requests.select(explode(array("desde", "hasta")).alias("fecha"))
    daily_counts = materialize(
        union_by_name([ledger, request_dates])
        .groupBy("fecha")
        .agg(count("id").alias("n")),
        dated=F.sum("n"),
    )
    end_offsets = add_running_totals(
        daily_counts.rows,
        [],
        [date_desc_sort_key("fecha")],
        {"end": col("n")},
        daily_counts.size,
    )
    bounds_df = join_lookup(
        requests, end_offsets.select(col("fecha").alias("desde"), "end"), ["desde"]
    )
    bounds_df = join_lookup(
        bounds_df,
        end_offsets.selectExpr("fecha AS hasta", "end - n AS start"),
        ["hasta"],
    )

    page = col("pagina").cast("bigint")
    page_size = col("tamano")
    total_rows = greatest(col("end") - col("start"), lit(0))
    total_pages = page_count(total_rows, page_size)
    first_offset = col("start") + page * page_size
    pages_df = bounds_df.withColumns(
        {
            "total_elementos": total_rows,
            "total_paginas": total_pages,
            "hay_siguiente": (page >= 0) & (page + 1 < total_pages),
            "first": when((page >= 0) & (page < total_pages), first_offset),
            "last": least(first_offset + page_size, col("end")) - 1,
        }
    )
    pages_df = materialize(pages_df.drop("start", "end")).rows
    offset_ranges = pages_df.select("first", "last").dropna().distinct()
    ids_df = _collect_page_ids(
        offset_ranges, with_offsets(ledger, daily_counts.metrics["dated"] or 0)
    )
    responses = join_lookup(pages_df, ids_df, ["first", "last"]).drop("first", "last")
    return responses.withColumn("ids", coalesce("ids", array()))


def _collect_page_ids(offset_ranges: DataFrame, ledger: DataFrame) -> DataFrame:
    """Collect the ids from offset ``first`` to ``last``. A page overlaps at most two ``MAX_PAGE_SIZE`` blocks."""

    def block_index(offset_col: str) -> Column:
        return integer_divide(col(offset_col), MAX_PAGE_SIZE)

    return (
        offset_ranges.withColumn(
            "block", explode(sequence(block_index("first"), block_index("last")))
        )
        .join(ledger.withColumn("block", block_index("offset")), "block")
        .filter(col("offset").between(col("first"), col("last")))
        .groupBy("first", "last")
        .agg(sort_array(collect_list(struct("offset", "id")))["id"].alias("ids"))
    )
