"""Document fingerprints that tell which paragraphs differ between two versions.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011). Each paragraph
digest is added to one cell in each of three rows; a cell holds a count, the XOR of its digests and
the XOR of their checksums. Subtracting two tables cancels the shared paragraphs, however many they
are. A cell left with one digest gives it away, and removing that digest frees further cells.

Everything is a built-in expression within one row, so nothing is shuffled. Only occupied cells are
kept, and a step costs one sort of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions.text import bind
from fareloom.llm.frames import make_struct, with_struct_fields

SKETCH_DEPTH = 3
DEFAULT_WIDTH = 16
_WIDTH_GROWTH_FACTOR = 4
_MAX_RETRIES = 12
_MAX_PEEL_ROUNDS = 32


def build_sketch(text: Column, width: int = DEFAULT_WIDTH) -> Column:
    """A text's table of ``ROWS`` by ``width`` ``cells``, and the ``digests`` to build larger ones.

    A paragraph is a non-empty line and its digest is its ``xxhash64``. Order and repeats of
    paragraphs do not count. Null and empty texts have no paragraphs and no occupied cell.
    """
    size = F.lit(width).cast("long")
    return bind(
        F.array_distinct(
            F.transform(
                _split_paragraphs(text), lambda paragraph: F.xxhash64(paragraph)
            )
        ),
        lambda digests: make_struct(
            width=size, cells=_table(digests, size), digests=digests
        ),
    )


def serialize_sketch(sketched: Column) -> Column:
    """A sketch as its width and each occupied cell's ``place:count:digests:checksums``."""
    cells = F.transform(
        sketched["cells"],
        lambda cell: F.concat_ws(
            ":",
            cell["place"],
            cell["count"],
            F.hex(cell["digest"]),
            F.hex(cell["checksum"]),
        ),
    )
    return F.concat_ws(" ", sketched["width"], cells)


def diff_sketches(old: Column, new: Column) -> Column:
    """Compare two columns of sketches.

    The struct holds the sorted digests ``removed`` from ``old`` and ``added`` in ``new``, the
    ``width`` at which peeling succeeded, and ``likeness``: shared paragraphs over all paragraphs,
    1 if neither side has any. When too many differ for the stored tables, or their widths are
    unequal, both are built again four times as wide until peeling empties the difference.
    """

    def attempt(width: Column) -> Column:
        def cells(side: Column) -> Column:
            rebuilt = _table(side["digests"], width)
            return F.when(side["width"] == width, side["cells"]).otherwise(rebuilt)

        return make_struct(
            width=width, peeled=_peel(_subtract_cells(cells(old), cells(new)), width)
        )

    def retry(last: Column, _: Column) -> Column:
        solved = F.size(last["peeled"]["cells"]) == 0
        return F.when(solved, last).otherwise(
            bind(last["width"] * _WIDTH_GROWTH_FACTOR, attempt)
        )

    def summary(last: Column) -> Column:
        stuck = F.raise_error(
            "The difference of two sketches could not be peeled at any width"
        )
        return _build_diff_result(
            last["peeled"], last["width"], F.size(old["digests"])
        ).otherwise(stuck)

    retries = F.sequence(F.lit(1), F.lit(_MAX_RETRIES))
    return F.aggregate(retries, bind(old["width"], attempt), retry, summary)


def diff_fingerprints(old: Column, new: Column) -> Column:
    """:func:`difference` from two fingerprint strings alone, where the texts are not at hand.

    It is null if too many paragraphs differ for their width, if the widths are unequal or if a
    string is null. Only those rows need their texts, to be sketched again and compared wider.
    """

    def compare(tables: Column) -> Column:
        before = tables["old"]
        after = tables["new"]
        width = tables["old"]["width"]
        n_old = (
            F.aggregate(before["cells"]["count"], F.lit(0), lambda a, b: a + b)
            / SKETCH_DEPTH
        )
        peeled = _peel(_subtract_cells(before["cells"], after["cells"]), width)
        found = bind(peeled, lambda state: _build_diff_result(state, width, n_old))
        return F.when(width == after["width"], found)

    return bind(
        make_struct(old=_parse_fingerprint(old), new=_parse_fingerprint(new)), compare
    )


def find_paragraphs_by_digest(text: Column, digests: Column) -> Column:
    """The distinct paragraphs of ``text`` that have one of the recovered ``digests``, in order."""
    return F.filter(
        F.array_distinct(_split_paragraphs(text)),
        lambda paragraph: F.array_contains(digests, F.xxhash64(paragraph)),
    )


def fingerprint_documents(docs: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add each row's ``sketch`` and its ``fingerprint`` string, whose length ``width`` bounds.

    Rows are independent, so repeated rows repeat. Null and empty texts share one fingerprint.
    Long texts count to their last paragraph. Columns with these two names are replaced, others
    stay, and no rows give no rows.
    """
    sketched = docs.withColumn("sketch", build_sketch(F.col("text"), width))
    return sketched.withColumn("fingerprint", serialize_sketch(F.col("sketch")))


def compare_versions(versions: DataFrame, old: str, new: str) -> DataFrame:
    """Add the fields of :func:`difference` between the sketch columns ``old`` and ``new``.

    Repeated rows repeat. Columns with the added names are replaced, others stay, and no rows give
    no rows.
    """
    return with_struct_fields(versions, diff_sketches(F.col(old), F.col(new)))


def _split_paragraphs(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "\n"), "")


def _parse_fingerprint(fingerprint: Column) -> Column:
    """The ``width`` and ``cells`` that :func:`as_string` spelled."""

    def cell(fields: Column) -> Column:
        digest, checksum = (F.conv(fields[at], 16, -10).cast("long") for at in (2, 3))
        place = fields[0].cast("long")
        count = fields[1].cast("int")
        return make_struct(place=place, count=count, digest=digest, checksum=checksum)

    def table(parts: Column) -> Column:
        spelled = F.transform(
            F.slice(parts, 2, F.size(parts)), lambda part: F.split(part, ":")
        )
        return make_struct(
            width=parts[0].cast("long"), cells=F.transform(spelled, cell)
        )

    return bind(F.split(fingerprint, " "), table)


def _build_diff_result(peeled: Column, width: Column, n_old: Column) -> Column:
    """What peeling found out about a text of ``n_old`` paragraphs; null if it got stuck."""
    likeness = F.try_divide(
        n_old - F.size(peeled["removed"]), n_old + F.size(peeled["added"])
    )
    found = make_struct(
        removed=F.sort_array(peeled["removed"]),
        added=F.sort_array(peeled["added"]),
        width=width,
        likeness=F.coalesce(likeness, F.lit(1.0)),
    )
    return F.when(F.size(peeled["cells"]) == 0, found)


def _entries(digests: Column, count: int, width: Column) -> Column:
    """What adding each digest ``count`` times puts into its cell of each row."""

    def cells(digest: Column) -> Column:
        places = [
            F.pmod(F.xxhash64(digest, F.lit(row)), width) * SKETCH_DEPTH + row
            for row in range(SKETCH_DEPTH)
        ]
        content = {
            "count": F.lit(count),
            "digest": digest,
            "checksum": F.xxhash64(digest),
        }
        return F.array(*[make_struct(place=place, **content) for place in places])

    return F.flatten(F.transform(digests, cells))


def _add_cells(total: Column, entry: Column) -> Column:
    return make_struct(
        place=total["place"],
        count=total["count"] + entry["count"],
        digest=total["digest"].bitwiseXOR(entry["digest"]),
        checksum=total["checksum"].bitwiseXOR(entry["checksum"]),
    )


def _sum_cells_by_index(entries: Column) -> Column:
    """The cells that ``entries`` add up to, in order, without those that cancel out."""

    def totals(ordered: Column) -> Column:
        def is_edge(at: Column) -> Column:
            return ~F.get(ordered, at - 1)["place"].eqNullSafe(
                F.get(ordered, at)["place"]
            )

        def total(start: Column, end: Column) -> Column:
            return F.aggregate(
                F.slice(ordered, start + 2, end - start - 1), ordered[start], _add_cells
            )

        def between(edges: Column) -> Column:
            ends = F.slice(edges, 2, F.size(edges))
            return F.transform(ends, lambda end, run: total(edges[run], end))

        return bind(F.filter(F.sequence(F.lit(0), F.size(ordered)), is_edge), between)

    return F.filter(
        bind(F.sort_array(entries), totals),
        lambda cell: (cell["checksum"] != 0)
        | (cell["digest"] != 0)
        | (cell["count"] != 0),
    )


def _table(digests: Column, width: Column) -> Column:
    return _sum_cells_by_index(_entries(digests, 1, width))


def _subtract_cells(cells: Column, others: Column) -> Column:
    negated = F.transform(others, lambda cell: cell.withField("count", -cell["count"]))
    return _sum_cells_by_index(F.concat(cells, negated))


def _get_pure_cell_digests(cells: Column, count: int) -> Column:
    """The digests that have a cell to themselves, with the sign ``count``."""
    pure = F.filter(
        cells,
        lambda cell: (cell["count"] == count)
        & (cell["checksum"] == F.xxhash64(cell["digest"])),
    )
    return F.array_distinct(pure["digest"])


def _peel(cells: Column, width: Column) -> Column:
    """Take all lone digests out at once, again and again. Any ``cells`` left mean failure."""

    def step(state: Column, _: Column) -> Column:
        def take_out(lone: Column) -> Column:
            undone = [
                _entries(lone["removed"], -1, width),
                _entries(lone["added"], 1, width),
            ]
            rest = make_struct(
                cells=_sum_cells_by_index(F.concat(state["cells"], *undone)),
                removed=F.concat(state["removed"], lone["removed"]),
                added=F.concat(state["added"], lone["added"]),
                ended=F.lit(False),
            )
            found = F.size(lone["removed"]) + F.size(lone["added"]) > 0
            return F.when(found, rest).otherwise(state.withField("ended", F.lit(True)))

        left = state["cells"]
        lone = make_struct(
            removed=_get_pure_cell_digests(left, 1),
            added=_get_pure_cell_digests(left, -1),
        )
        return F.when(state["ended"], state).otherwise(bind(lone, take_out))

    none = F.array().cast("array<long>")
    start = make_struct(cells=cells, removed=none, added=none, ended=F.lit(False))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_MAX_PEEL_ROUNDS)), start, step)
