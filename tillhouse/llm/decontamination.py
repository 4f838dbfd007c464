"""Find benchmark items in documents, even with other numbers, names and units put in.

Both sides are turned into templates, in which such words are typed slots. Windows of the templates
are joined by hash. Where a document follows an item for long enough, the slots are checked: a
re-parameterised question replaces the same value in the same way throughout, while a text that
merely has the same shape doesn't. All of it is done by SQL functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    checkpoint_phase,
    repartition_small_input,
    text_or_empty,
)
from tillhouse.llm.sieve import bloom_filter_join

TOKEN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++){0,6}|[%$€£¥°]"
# In a template, a slot is one of these codes, and any other word is its hash.
NUMBER, NAME, UNIT = 1, 2, 3
# Numbers that are spelled out.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half twice
""".split()
# Units of money, length, weight, volume, time and proportion.
UNITS = """
    $ € £ ¥ dollar dollars cent cents euro euros pound pounds yen
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres
    centimeter centimeters inch inches foot feet ft yard yards mile miles mph
    mg g kg gram grams kilogram kilograms ounce ounces oz lb lbs ton tons
    ml l liter liters litre litres gallon gallons cup cups
    seconds minute minutes hour hours day days week weeks month months year years
    % percent ° degree degrees
""".split()
# Words that are capitalised because they open a sentence, not because they are names.
SENTENCE_STARTERS = """
    a after an and as at before but by calculate compute each every find for from given he her his
    how if in is it its let of on she so solve suppose that the their then there these they this to
    we what when where which while who why with you
""".split()
# A match with other values needs a literal word for so many of the tokens it must cover. With
# fewer, it would fit any table of figures.
TOKENS_PER_LITERAL = 4
# The benchmark's windows are broadcast up to this size, and only a sieve of them beyond it.
BROADCAST_BYTES = 128 << 20
WINDOW_OVERHEAD_BYTES = 320
ROW_KEY = ("doc_id", "text_hash")


@dataclass(frozen=True)
class MatchThresholds:
    """What counts as a match, in tokens.

    Windows of ``window`` tokens must cover ``min_tokens`` of an item, at one alignment. A shorter
    item must match whole, and one of under ``shortest_item`` tokens is too vague to look for.
    """

    window: int = 8
    min_tokens: int = 13
    shortest_item: int = 5


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    strictness: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """For every row of ``docs``, the items of ``benchmark`` (``item_id``, ``text``) that it holds.

    The result has ``doc_id``, ``contaminated``, the sorted ``item_ids``, the ``matched_tokens`` of
    the longest match, and ``reparameterised``, which tells that a match changes some slot.
    Punctuation, spacing and case are ignored.

    Each row is judged by its own whole text, also if its id is null or repeated. Null and empty
    texts match nothing, on either side. Repeated items count once, and one without an id still
    contaminates but isn't listed. Other columns are ignored. No documents give no rows, and an
    empty benchmark leaves all clean.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    found = _find_contaminated_rows(docs, benchmark, strictness)
    return rows.join(
        found, _row_join_condition(rows["doc_id"], rows["text_hash"], found), "left"
    ).select(
        rows["doc_id"],
        F.col("matched_tokens").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("matched_tokens", F.lit(0)).alias("matched_tokens"),
        F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    strictness: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """The rows, with all their columns, in which ``find_contamination`` finds nothing."""
    found = _find_contaminated_rows(docs, benchmark, strictness)
    return docs.join(
        found,
        _row_join_condition(docs["doc_id"], F.xxhash64(docs["text"]), found),
        "left_anti",
    )


def build_templates(rows: DataFrame, *keep: str) -> DataFrame:
    """The columns to ``keep``, each text's lower-case ``words``, and its template's ``codes``."""

    def code(token: Column, word: Column) -> Column:
        is_name = (
            (token != word) & ~word.isin(SENTENCE_STARTERS) & (token != F.upper(token))
        )
        return (
            F.when(
                F.ascii(word).between(ord("0"), ord("9")) | word.isin(NUMBER_WORDS),
                NUMBER,
            )
            .when(word.isin(UNITS), UNIT)
            .when(is_name, NAME)
            .otherwise(F.xxhash64(word))
        )

    return (
        rows.select(
            *keep,
            F.regexp_extract_all(text_or_empty(), F.lit(TOKEN), 0).alias("tokens")
        )
        .withColumn("words", F.transform("tokens", lambda token: F.lower(token)))
        .select(*keep, "words", F.zip_with("tokens", "words", code).alias("codes"))
    )


def _row_join_condition(doc_id: Column, text_hash: Column, found: DataFrame) -> Column:
    return doc_id.eqNullSafe(found["doc_id"]) & (text_hash == found["text_hash"])


def _find_contaminated_rows(
    docs: DataFrame, benchmark: DataFrame, strictness: MatchThresholds
) -> DataFrame:
    items = _build_item_templates(benchmark, strictness)
    # There is a width for each length of item below the window's, so no more than a few.
    widths = [width for (width,) in items.select("width").distinct().collect()] or [1]
    index = checkpoint_phase(_build_item_windows(items, strictness))

    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    shapes = build_templates(repartition_small_input(rows, "doc_id"), *ROW_KEY)
    windows = _explode_windows(shapes, F.explode(F.lit(widths)), strictness).select(
        *ROW_KEY, "start", "key", _slice_window("words").alias("words")
    )
    return checkpoint_phase(
        _filter_alignments(_alignments(_join_windows(windows, index)), strictness)
        .groupBy(*ROW_KEY)
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max(F.size("tokens")).alias("matched_tokens"),
            F.bool_or(F.exists("tokens", lambda t: t.expected != t.found)).alias(
                "reparameterised"
            ),
        )
    )


def _join_windows(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Join the windows of both sides. Those of the corpus are too many to be shuffled."""
    size = F.octet_length(F.array_join("item_words", "")) + WINDOW_OVERHEAD_BYTES
    if index.agg(F.zeroifnull(F.sum(size))).first()[0] <= BROADCAST_BYTES:
        return windows.join(F.broadcast(index), "key")
    return bloom_filter_join(windows, index, "key", row_id="doc_id")


def _build_item_templates(
    benchmark: DataFrame, strictness: MatchThresholds
) -> DataFrame:
    """Each item as it is written, and in lower case, where its names can't be told from words."""
    spellings = benchmark.select(
        "item_id",
        F.xxhash64("text").alias("item_hash"),
        F.explode(F.array("text", F.lower("text"))).alias("text"),
    )
    return (
        build_templates(spellings, "item_id", "item_hash")
        .withColumn("width", F.least(F.size("words"), F.lit(strictness.window)))
        .filter(F.size("words") >= max(1, strictness.shortest_item))
    )


def _build_item_windows(items: DataFrame, strictness: MatchThresholds) -> DataFrame:
    return (
        _explode_windows(items, F.col("width"), strictness)
        .select(
            "key",
            "item_id",
            "item_hash",
            F.size("words").alias("item_tokens"),
            F.col("start").alias("item_start"),
            _slice_window("words").alias("item_words"),
            _slice_window("codes").alias("item_codes"),
        )
        .filter(F.col("key").isNotNull())
        .distinct()
    )


def _explode_windows(
    shapes: DataFrame, width: Column, strictness: MatchThresholds
) -> DataFrame:
    """One row for each ``key`` of the window of each ``width`` at each ``start``."""

    def in_lower_case(word: Column, code: Column) -> Column:
        return F.when(code == NAME, F.xxhash64(word)).otherwise(code)

    last = F.size("codes") - F.col("width")
    return (
        shapes.withColumn(
            "lower_case_codes", F.zip_with("words", "codes", in_lower_case)
        )
        .withColumn("width", width)
        .withColumn("start", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))))
        .withColumn("template", _slice_window("codes"))
        .withColumn("key", F.explode(_window_keys(strictness)))
    )


def _slice_window(column: str) -> Column:
    return F.slice(column, F.col("start") + 1, F.col("width"))


def _is_literal(code: Column) -> Column:
    return ~code.isin(NUMBER, NAME, UNIT)


def _window_keys(strictness: MatchThresholds) -> Column:
    """The hashes by which a window is joined, some of which may be null.

    A template of nothing but slots would fit any table of figures. Such a window is keyed by its
    values, and by its template with the nearest literal word on either side. Those are sought as
    far as a shortest match around the window reaches.

    A capitalised word may be in lower case on the other side, so a window with names is also keyed
    by the template that it has in lower case.

    This runs for every token of the corpus, in one generated method, which the JVM compiles only
    up to 8,000 bytes. So windows are handled as arrays, and not spelled out place by place.
    """
    template = F.xxhash64("template")

    def anchored(places: range) -> Column:
        around = [
            (F.lit(place), F.get("codes", F.col("start") + place)) for place in places
        ]
        words = [
            F.when(_is_literal(code), F.xxhash64(place, code)) for place, code in around
        ]
        return F.coalesce(*words, F.lit(None).cast("long")).bitwiseXOR(template)

    # A narrower window is a whole item, which has no words around it.
    reach = strictness.min_tokens - strictness.window
    sides = (range(-1, -reach - 1, -1), range(strictness.window, strictness.min_tokens))
    has_literal = (F.array_min("template") < NUMBER) | (F.array_max("template") > UNIT)
    has_name = F.array_contains("template", NAME)
    in_lower_case = F.when(has_name, F.xxhash64(_slice_window("lower_case_codes")))
    as_slots = F.array(
        F.xxhash64(_slice_window("words")), *map(anchored, sides), in_lower_case
    )
    return F.when(has_literal, F.array(template, in_lower_case)).otherwise(as_slots)


def _alignments(matches: DataFrame) -> DataFrame:
    """The matched ``tokens`` of an item, no more than it has, at each of its places in a row."""
    token = F.struct(
        (F.col("item_start") + F.col("place")).alias("position"),
        F.col("item_words")[F.col("place")].alias("expected"),
        "found",
    )
    code = F.col("item_codes")[F.col("place")]
    is_verbatim = F.col("words") == F.col("item_words")
    return (
        matches.select("*", F.posexplode("words").alias("place", "found"))
        .withColumn("shift", F.col("start") - F.col("item_start"))
        .groupBy(*ROW_KEY, "item_id", "item_hash", "item_tokens", "shift")
        .agg(
            F.collect_set(token).alias("tokens"),
            F.collect_set(F.when(code == NAME, token)).alias("names"),
            F.size(F.collect_set(F.when(_is_literal(code), token.position))).alias(
                "literals"
            ),
            F.size(F.collect_set(F.when(is_verbatim, token.position))).alias(
                "verbatim_tokens"
            ),
        )
    )


def _filter_alignments(alignments: DataFrame, strictness: MatchThresholds) -> DataFrame:
    """Alignments that are long enough, and verbatim or with enough words and consistent slots."""

    def distinct(tokens: str, *fields: str) -> Column:
        values = F.transform(
            tokens, lambda token: F.xxhash64(*(token[name] for name in fields))
        )
        return F.size(F.array_distinct(values))

    one_value_each = distinct("tokens", "expected", "found") == distinct(
        "tokens", "expected"
    )
    names_stay_apart = distinct("names", "found") == distinct("names", "expected")
    needed = F.least("item_tokens", F.lit(strictness.min_tokens))
    enough_words = F.col("literals") * TOKENS_PER_LITERAL >= needed
    return alignments.filter(
        (F.col("verbatim_tokens") >= needed)
        | (
            (F.size("tokens") >= needed)
            & enough_words
            & one_value_each
            & names_stay_apart
        )
    )
