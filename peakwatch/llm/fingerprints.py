"""Document fingerprints by consistent weighted sampling.

The terms of a text are its pairs of neighbouring words, each weighted by how
often it occurs. Bids arrive at random times for every position of the fingerprint,
spread evenly over the weight axis of a term, and a text receives those below its own
weight. The first bid wins a position. Two texts agree on the winner with a probability
equal to the generalised Jaccard similarity of their weights.

The time of a term's n-th bid is gamma distributed with shape n: it is the sum of n
exponential waits, drawn from hashes, so that all texts see the same times. A text of
total weight W has its first bid for a position after 1 / W on average. Later bids than
a small multiple of this are only drawn if a position is still without one. The weight
axis is cut into cells that double in width, which keeps the work for a heavy term small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakwatch.llm.tables import bind, read_table, words_of

# Positions of a fingerprint; a power of two. The error of a likeness is at most about 0.5 / sqrt(POSITIONS).
POSITIONS = 64
# Times up to which bids are drawn, in units of 1 / total weight. The first leaves about one text in
# seventeen without a bid for some position, the second one in 2,500, the last one in 10^26.
HORIZONS = (7, 12, 64)
# Ids per group when each document is paired with the one after it.
IDS_PER_GROUP = 4_096

# How a bid is packed into a long: position, then time. The time's lowest bits name the winner.
_POSITION_BITS = POSITIONS.bit_length() - 1
_TIME_BITS = 63 - _POSITION_BITS
_TICKS = float(1 << _TIME_BITS) / HORIZONS[-1]
_CODE_BITS = 16
# Bits of a hash that make a random number between 0 and 1.
_RANDOM_BITS = 48


def term_hashes(text: Column) -> Column:
    """Hashes of the pairs of neighbouring words; of the word itself if there is only one."""
    def pairs(hashes: Column) -> Column:
        return F.when(F.size(hashes) < 2, hashes).otherwise(F.transform(
            F.slice(hashes, 1, F.size(hashes) - 1), lambda h, i: F.xxhash64(h, F.get(hashes, i + 1))))

    return bind(F.transform(words_of(text), lambda w: F.xxhash64(w)), pairs)


def repeated_terms(ordered: Column) -> Column:
    """Terms ``h`` that occur ``w`` >= 2 times in a sorted array of hashes."""
    def runs(again: Column) -> Column:
        starts = F.filter(F.transform(again, lambda h, i: F.when(
            (i == 0) | (h != F.get(again, i - 1)), i)), lambda i: i.isNotNull())
        return bind(starts, lambda s: F.transform(s, lambda start, i: F.struct(
            F.get(again, start).alias("h"),
            (F.coalesce(F.get(s, i + 1), F.size(again)) - start + 1).alias("w"))))

    return bind(F.filter(ordered, lambda h, i: h.eqNullSafe(F.get(ordered, i - 1))), runs)


def _uniform(drawn: Column) -> Column:
    """A number between 0 and 1, both excluded, from the upper bits of a hash."""
    return (F.shiftrightunsigned(drawn, 64 - _RANDOM_BITS) + 0.5) / float(1 << _RANDOM_BITS)


def _cell(name: Column, width: Column, share: Column) -> Column:
    return F.struct(name.alias("name"), width.alias("width"), share.alias("share"), F.lit(0.0).alias("time"))


def weight_cells(ordered: Column) -> Column:
    """The cells of the weight axis that the terms of a sorted array of hashes reach.

    The first cell of a term ends at weight 1, the next at 2, 4, 8 and so on. ``share``
    is the part of a cell below the term's weight. First cells may be listed again,
    which changes nothing, as their bids are equal.
    """
    def further(term: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.ceil(F.log2(term["w"])).cast("int")), lambda level: bind(
            F.pow(F.lit(2.0), level - 1), lambda start: _cell(
                F.xxhash64(term["h"], level), start, F.least(F.lit(1.0), (term["w"] - start) / start))))

    return F.concat(F.transform(ordered, lambda h: _cell(h, F.lit(1.0), F.lit(1.0))),
                    F.flatten(F.transform(repeated_terms(ordered), further)))


def bids_until(cells: Column, horizon: Column) -> Column:
    """All bids of the cells before a time, as longs that sort by position, then time."""
    def packed(cell: Column, turn: Column) -> Column:
        return F.shiftleft(F.xxhash64(cell["name"], turn), _TIME_BITS).bitwiseAND(F.lit((1 << 63) - 1)).bitwiseOR(
            (cell["time"] * _TICKS).cast("long"))

    def take_turn(state: Column, turn: Column) -> Column:
        """The next bid of every cell that has not passed the horizon."""
        later = F.filter(F.transform(state["open"], lambda c: F.struct(
            c["name"].alias("name"), c["width"].alias("width"), c["share"].alias("share"),
            (c["time"] - F.ln(_uniform(F.xxhash64(c["name"], turn))) / (c["width"] * POSITIONS)).alias("time"))),
            lambda c: c["time"] < horizon)

        def reached(c: Column) -> Column:
            return (c["share"] == 1.0) | (_uniform(F.xxhash64(turn, c["name"])) <= c["share"])

        return F.when(F.size(state["open"]) == 0, state).otherwise(bind(later, lambda cells: F.struct(
            cells.alias("open"),
            F.concat(state["bids"], F.transform(F.filter(cells, reached), lambda c: packed(c, turn))).alias("bids"))))

    # Ten standard deviations above the mean number of bids of the widest cell.
    mean = F.array_max(F.transform(cells, lambda c: c["width"])) * horizon * POSITIONS
    turns = bind(mean, lambda m: F.ceil(m + F.sqrt(m) * 10 + 15).cast("int"))
    return F.aggregate(F.sequence(F.lit(1), turns),
                       F.struct(cells.alias("open"), F.array().cast("array<bigint>").alias("bids")),
                       take_turn, lambda state: state["bids"])


def fingerprint(text: Column) -> Column:
    """The winners of all positions, as an array of shorts.

    Texts with the same words in the same order have equal fingerprints. A null
    text and one without words have an empty one.
    """
    def place(packed: Column) -> Column:
        return F.shiftrightunsigned(packed, _TIME_BITS)

    def winners(given: Column) -> Column:
        def first_bids(horizon: int) -> Column:
            bids = bids_until(given["cells"], F.lit(float(horizon)) / given["weight"])
            return bind(F.sort_array(bids), lambda s: F.filter(
                s, lambda x, i: (i == 0) | (place(x) != place(F.get(s, i - 1)))))

        def complete(found: Column, otherwise: Column) -> Column:
            return bind(found, lambda f: F.when(F.size(f) == POSITIONS, f).otherwise(otherwise))

        found = first_bids(HORIZONS[-1])
        for horizon in reversed(HORIZONS[:-1]):
            found = complete(first_bids(horizon), found)
        return F.transform(found, lambda x: (
            x.bitwiseAND(F.lit((1 << _CODE_BITS) - 1)) - (1 << _CODE_BITS - 1)).cast("short"))

    return bind(F.sort_array(term_hashes(text)), lambda ordered: F.when(
        F.size(ordered) == 0, F.array().cast("array<short>")).otherwise(bind(
            F.struct(weight_cells(ordered).alias("cells"), F.size(ordered).alias("weight")), winners)))


def likeness(one: Column, other: Column) -> Column:
    """Estimated generalised Jaccard similarity of two fingerprints, 0 to 1.

    Equal fingerprints, two empty ones included, have 1. Null counts as empty.
    """
    empty = F.array().cast("array<short>")

    def share(pair: Column) -> Column:
        a, b = pair["a"], pair["b"]
        return F.when(F.greatest(F.size(a), F.size(b)) == 0, 1.0).otherwise(
            F.size(F.filter(a, lambda x, i: x == F.get(b, i))) / POSITIONS)

    return bind(F.struct(F.coalesce(one, empty).alias("a"), F.coalesce(other, empty).alias("b")), share)


def as_string(winners: Column) -> Column:
    """Fingerprint as text: four hexadecimal digits for each position."""
    return F.array_join(F.transform(winners, lambda x: F.lpad(
        F.lower(F.hex(x.cast("int") + (1 << _CODE_BITS - 1))), 4, "0")), "")


def with_next(docs: DataFrame, columns: list[str], ids_per_group: int = IDS_PER_GROUP,
              derived: dict[str, Column] | None = None) -> DataFrame:
    """Adds ``next_<column>``: the values of the following row by ``doc_id``, then text.

    The last row is followed by the first. Rows are grouped by ranges of ids, so
    no task orders the whole table; the first row of each group also travels to
    the group before it. Null ids come first. ``derived`` columns are added too; they
    are computed after the first rows have been found, once for each row.
    """
    derived = derived or {}
    group = F.coalesce(F.floor(F.col("doc_id") / ids_per_group), F.lit(-(1 << 62)))
    grouped = docs.withColumn("_group", group)
    # One short row per group of ids, so a single window over them stays small.
    in_order = Window.orderBy("_group")
    groups = grouped.groupBy("_group").agg(F.min("doc_id").alias("_first"))
    before = groups.select(
        "_group", "_first",
        F.coalesce(F.lag("_group").over(in_order), F.max("_group").over(
            in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("_before"))
    heads = (grouped.join(before.withColumnRenamed("_group", "_of"),
                          (F.col("_group") == F.col("_of")) & F.col("doc_id").eqNullSafe(F.col("_first")))
             .groupBy("_before").agg(F.min(F.struct("text", *[c for c in columns if c != "text"])).alias("_head"))
             .select(F.col("_before").alias("_group"), "_head"))
    guests = heads.select(
        F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id"),
        *[F.col("_head")[c].alias(c) for c in columns], "_group", F.lit(True).alias("_guest"))
    rows = grouped.select("doc_id", *columns, "_group", F.lit(False).alias("_guest")).unionByName(guests).withColumns(derived)
    following = Window.partitionBy("_group").orderBy("_guest", "doc_id", "text")
    return (rows.select("*", *[F.lead(c).over(following).alias(f"next_{c}") for c in [*columns, *derived]])
            .where(~F.col("_guest")).drop("_guest", "_group"))


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose last quarter is overwritten.

    The overwriting text is the start of the next document. ``near_edited`` and
    ``near_next`` tell how alike the document is to that copy and to the next
    document.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(docs, ["text"], derived={"winners": fingerprint(F.col("text"))})
    cut = F.floor(F.length("text") / 4).cast("int")
    edited = paired.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), "winners", "next_winners",
        F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - cut),
                 F.substring(F.col("next_text"), F.lit(1), cut)).alias("edited"))
    sampled = edited.select("*", fingerprint(F.col("edited")).alias("edited_winners"))
    return sampled.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_string(F.col("winners")).alias("fingerprint"),
        as_string(F.col("edited_winners")).alias("edited_fingerprint"),
        likeness(F.col("winners"), F.col("edited_winners")).alias("near_edited"),
        likeness(F.col("winners"), F.col("next_winners")).alias("near_next"))
