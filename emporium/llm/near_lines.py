"""Find lines that repeat earlier ones, but for a few edits, by a segment join.

Lines are compared word by word.  A line with up to ``e`` edits still holds one of
``e`` + 1 equal segments of its twin unchanged, and near its old place, so each line
looks for the runs of words that could be such a segment of a line of nearly its length.
Lines that share a run are compared with the earliest of them first; only those that do
not resemble it are compared with the others.  An edit distance within a narrow band
decides.  The band's cells of a column fit into the bits of one number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import WORD, perhaps_among, staged, text_of

MOST_EDITS = 8


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used, within
    other functions' bodies too."""
    return F.transform(F.array(value), use)[0]


def _bits(value: Column, low: Column, band: int) -> Column:
    """How many of the bits from ``low`` to below the band's last one are set."""
    return sum((F.when(low <= r, value.bitwiseAND(1 << r) / (1 << r)).otherwise(0) for r in range(2 * band)), F.lit(0))


def edit_distance(a: Column, b: Column, band: int) -> Column:
    """Edit distance of two arrays whose sizes differ by at most ``band``; a result
    above ``band`` only says that the distance is above it, too.

    For each element of ``b``, bits tell which cells of the band grow or shrink
    against the cell above them; the score follows the band's lower edge."""
    full = (1 << (2 * band + 1)) - 1
    matches = F.transform(b, lambda c, j: sum((
        F.when(F.get(a, j + (r - band)) == c, 1 << r).otherwise(0) for r in range(2 * band + 1)), F.lit(0)))

    def column(s: Column, m: Column) -> Column:
        up, down = s["up"], s["down"]
        flat = ((m.bitwiseAND(up) + up).bitwiseXOR(up)).bitwiseOR(m).bitwiseOR(down).bitwiseAND(full)
        return F.struct(up.alias("up"), down.alias("down"), s["score"].alias("score"), flat.alias("flat"))

    def step(s: Column, m: Column) -> Column:
        return _bound(column(s, m), _next)

    def _next(s: Column) -> Column:
        right = s["down"].bitwiseOR(F.lit(full).bitwiseXOR(s["flat"].bitwiseOR(s["up"])))
        left, moved = s["flat"].bitwiseAND(s["up"]), F.shiftright(s["flat"], 1)
        return F.struct(left.bitwiseOR(F.lit(full).bitwiseXOR(moved.bitwiseOR(right))).alias("up"), moved.bitwiseAND(right).alias("down"),
                        (s["score"] + F.when(s["flat"] >= 1 << (2 * band), 0).otherwise(1)).alias("score"))

    start = F.struct(F.lit(full - (1 << band) + 1).alias("up"), F.lit(0).alias("down"), F.lit(band).alias("score"))
    low = F.size(a) - F.size(b) + band
    return F.aggregate(matches, start, step, lambda s: (
        s["score"] - _bits(s["up"], low, band) + _bits(s["down"], low, band)).cast("int"))


def allowed_edits(size: Column) -> Column:
    """Edits between a line of ``size`` parts and a longer twin: one, and one more for each ten."""
    return F.least(1 + F.floor(size / 10), F.lit(MOST_EDITS)).cast("int")


def parts(line: Column) -> Column:
    """Hashes of a line's words, or of its characters where it has fewer than 5 words, as
    in scripts without spaces.  Null for lines under 20 characters and 5 words."""
    def hashes(pattern: str) -> Column:
        return F.transform(F.regexp_extract_all(line, F.lit(pattern), F.lit(0)), lambda x: F.xxhash64(x))

    return _bound(hashes(WORD), lambda words: F.when(F.size(words) >= 5, words).when(F.length(line) >= 20, hashes("(?s).")))


def _segments(size: Column, less: Column) -> Column:
    """Start and size of the runs of a line of ``size`` parts that may be a segment of a
    line with ``less`` fewer.

    Edits before a segment shift it; those after it make up the rest of the difference in
    size.  With the leftmost unchanged segment in mind, at most ``i`` edits lie before
    segment ``i``, and at most the others from it on."""
    def runs(shorter: Column, edits: Column) -> Column:
        def shifted(i: Column) -> Column:
            begin, end = (F.floor(shorter * x / (edits + 1)).cast("int") for x in (i, i + 1))
            low, high = F.greatest(-i, less - edits + i), F.least(i, less + edits - i)
            return F.when(low <= high, F.transform(F.sequence(low, high), lambda shift: F.struct(
                (begin + shift).alias("start"), (end - begin).alias("size")))).otherwise(F.array())
        return F.flatten(F.transform(F.sequence(F.lit(0), edits), shifted))

    return runs(size - less, allowed_edits(size - less))


def _listed_runs(spark) -> DataFrame:
    """For lines of up to 1024 parts, by their size: the runs that they are found by."""
    sizes = spark.range(5, 1025).select(F.col("id").cast("int").alias("size"))
    return sizes.select("size", _runs(F.col("size")).alias("runs"))


def _runs(size: Column) -> Column:
    lesser = F.sequence(F.lit(0), F.least(allowed_edits(size), size - 5))
    return F.array_distinct(F.flatten(F.transform(lesser, lambda less: _segments(size, less))))


def _own_segments(size: Column) -> Column:
    """Start and size of the segments of a line of ``size`` parts, one of which every longer
    twin has, too."""
    edits = allowed_edits(size)
    cut = F.transform(F.sequence(F.lit(0), edits + 1), lambda i: F.floor(size * i / (edits + 1)).cast("int"))
    return _bound(cut, lambda c: F.transform(F.sequence(F.lit(1), edits + 1), lambda i: F.struct(
        F.get(c, i - 1).alias("start"), (F.get(c, i) - F.get(c, i - 1)).alias("size"))))


def _keys(runs: Column | str) -> Column:
    """Hashes of the given runs of ``parts``, each once."""
    return F.array_distinct(F.transform(runs, lambda r: F.xxhash64(F.slice("parts", r["start"] + 1, r["size"]))))


def _places(hashes: int) -> int:
    """Size of a bitmap, as a power of 2, that has over 8 places for each of ``hashes``, but
    at most 128 MB."""
    return min(max((8 * hashes).bit_length(), 20), 30)


def _close(a: str, b: str) -> Column:
    """Whether two lines may be twins by size and by the parity of their parts: an edit
    turns at most two of its bits."""
    shorter = F.least(f"{a}.size", f"{b}.size")
    return ((F.col(f"{a}.line_no") != F.col(f"{b}.line_no")) & (F.abs(F.col(f"{a}.size") - F.col(f"{b}.size")) <= allowed_edits(shorter))
            & (F.bit_count(F.col(f"{a}.parity").bitwiseXOR(F.col(f"{b}.parity"))) <= 2 * allowed_edits(shorter)))


def _twins(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """The ``pairs`` of ``line_no`` and ``other`` within the edits allowed."""
    pairs = staged(pairs.distinct(), "line-pairs")
    wanted = staged(pairs.select(F.explode(F.array("line_no", "other")).alias("wanted")).distinct(), "paired-line-numbers")
    texts = staged(perhaps_among(lines.select("line_no", "line"), "line_no", wanted, "wanted").dropDuplicates(["line_no"])
                   .join(wanted, F.col("line_no") == F.col("wanted")).select("line_no", parts(F.col("line")).alias("parts")), "paired-lines")
    both = pairs.join(texts.toDF("line_no", "one"), "line_no").join(texts.toDF("other", "two"), "other")
    return staged(both.filter(edit_distance(F.col("one"), F.col("two"), MOST_EDITS) <= allowed_edits(F.least(F.size("one"), F.size("two"))))
                  .select(pairs.columns), "similar-lines")


def similar_lines(lines: DataFrame) -> DataFrame:
    """Pairs ``line_no`` and ``other`` of distinct lines that resemble each other.  Each line
    that resembles one with a smaller ``doc_id`` (null first), or one with the same, is in a pair
    with such a line, though not with all of them.

    ``lines`` has ``line_no``, ``doc_id`` and ``line``; lines may repeat."""
    # Short hashes do to find candidates.
    short = F.transform(parts(F.col("line")), lambda x: F.pmod(x, F.lit((1 << 31) - 1)).cast("int"))
    bits = F.expr("aggregate(parts, 0L, (bits, x) -> bits ^ shiftleft(1L, x & 63))")
    sized = staged(lines.select("line_no", "doc_id", short.alias("parts")).withColumn("parity", bits), "line-parts").filter(
        "parts is not null").withColumn("size", F.size("parts"))
    with_runs = (sized.filter("size < 1025").join(F.broadcast(_listed_runs(lines.sparkSession)), "size")
                 .unionByName(sized.filter("size >= 1025").withColumn("runs", _runs(F.col("size")))))
    # Every line here has runs.  A plain explode would work them out once more, to drop empty lists.
    runs = with_runs.select("line_no", "doc_id", "size", "parity", F.explode_outer(_keys("runs")).alias("key"))
    # Similar lines share a segment of the shorter one.  Most other runs are no line's segment,
    # and go before anything is stored.
    segments = sized.select(F.explode_outer(_keys(_own_segments(F.col("size")))).alias("segment"))
    n_segments = sized.agg(F.sum(allowed_edits(F.col("size")) + 1)).first()[0] or 0
    known = staged(perhaps_among(runs, "key", segments, "segment", _places(n_segments)), "line-keys")
    # Most segments stand in one line only.  They are counted alone, before anything else moves.
    shared = staged(known.groupBy("key").count().filter("count > 1").select(F.col("key").alias("shared")), "shared-runs")
    entries = staged(perhaps_among(known, "key", shared, "shared")
                     .groupBy("key", "line_no", "size", "parity").agg(F.min(F.coalesce("doc_id", F.lit(-1 << 63))).alias("doc")), "line-runs")
    leaders = entries.groupBy("key").agg(F.min(F.struct("doc", "line_no", "size", "parity")).alias("b"), F.count("*").alias("n")).filter("n > 1")
    ends = [F.col("a.line_no"), F.col("b.line_no").alias("other")]
    led = _twins(entries.alias("a").join(leaders, "key").filter(_close("a", "b")).select(*ends, F.expr("b.doc < a.doc").alias("settled")), lines)
    open_ = entries.join(led.filter("settled").select("line_no").distinct(), "line_no", "left_anti")
    rest = open_.alias("a").join(entries.alias("b"), "key").filter(_close("a", "b") & F.expr("b.doc <= a.doc")).select(*ends)
    return led.drop("settled").unionByName(_twins(rest, lines))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``n_lines`` with a word, and the places
    (from 0, among all lines) of lines that equal an earlier line (``equal``) or only
    resemble one (``similar``).  Earlier means a smaller ``doc_id``, null first, or a
    place further up.  A null text has no lines.

    Lines resemble each other if one turns into the other by changing, adding or dropping
    a word, and one more word for each ten of the shorter one, up to 8.  With fewer than 5
    words and at least 20 characters, characters take the place of words; still shorter
    lines only match equal ones."""
    texts = docs.select("doc_id", F.split(text_of(), "\n").alias("lines"))
    rows = staged(texts.select(F.monotonically_increasing_id().alias("row_no"), "doc_id", F.transform(
        "lines", lambda s: F.when(s.rlike(WORD), F.xxhash64(s))).alias("lines")), "lines")
    places = rows.select("doc_id", "row_no", F.posexplode("lines").alias("place", "line_no")).filter("line_no is not null")
    first = places.groupBy("line_no").agg(F.min(F.struct("doc_id", "row_no", "place")).alias("first"))
    lines = (texts.select("doc_id", F.explode("lines").alias("line")).filter(F.col("line").rlike(WORD))
             .withColumn("line_no", F.xxhash64("line")))
    pairs = similar_lines(lines)
    links = pairs.union(pairs.select("other", "line_no"))
    earliest = (links.join(first.toDF("other", "other_first"), "other").groupBy("line_no")
                .agg(F.min("other_first").alias("twin")))
    known = first.join(earliest, "line_no", "left").filter("twin < first").select("line_no", F.lit(True).alias("has_twin"))
    repeats = places.join(first, "line_no").join(known, "line_no", "left").withColumn(
        "equal", F.struct("doc_id", "row_no", "place") != F.col("first")).filter("equal or has_twin")
    found = repeats.groupBy("row_no").agg(
        F.array_sort(F.collect_list(F.when(F.col("equal"), F.col("place")))).alias("equal"),
        F.array_sort(F.collect_list(F.when(~F.col("equal"), F.col("place")))).alias("similar"))
    none = F.array().cast("array<int>")
    return rows.join(found, "row_no", "left").select(
        "doc_id", F.size(F.array_compact("lines")).cast("long").alias("n_lines"),
        F.coalesce("equal", none).alias("equal"), F.coalesce("similar", none).alias("similar"))
