"""Detect benchmark items in documents, even when their numbers, names and units have changed.

Only Spark's built-in functions are used.

1. Each text is normalized to a *template*: its lowercased words, with typed placeholders for
   numbers, names and units. The replaced values are its *slots*.
2. The documents' template windows (n-grams) are hash-joined with the benchmark's. Only the hits
   are kept.
3. Adjacent hits are merged into passages, which are deduplicated so that each is processed once,
   however many documents contain it. A passage is aligned with the items, and an alignment counts
   if its slots are *consistent*: each of the item's values always maps to the same replacement,
   and distinct names stay distinct. In an inconsistent alignment, only verbatim windows count.
   Windows that are mostly slots count with changed values only if the whole alignment has enough
   plain words.

Items that differ only in their slot values form a *family*. A passage is aligned once per family,
regardless of the family's size, and is resolved to a specific item by looking up its values.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetry.frames import make_unique_name, alias_columns, record
from facetry.functions.arrays import or_empty
from facetry.functions.text import column
from facetry.llm import word_lists as words
from facetry.llm.columns import row_key, text_or_empty
from facetry.sources.scratch import materialize

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Alignments with fewer plain words must match verbatim. Items with fewer tokens are ignored.
MIN_WORDS = 4

# Broadcast the benchmark if it has at most this many windows (two hashes each).
MAX_BROADCAST_WINDOWS = 4_000_000

# Window columns that are identical for all items in a family.
_SHARED_COLUMNS = [
    "outline",
    "family",
    "length",
    "width",
    "item_place",
    "shape",
    "entries",
    "roles",
]

_OPENERS = "|".join(word.capitalize() for word in words.SENTENCE_OPENERS)
_NAME_WORD = rf"(?=\p{{Lu}}\p{{Ll}})(?!(?:{_OPENERS})(?!\p{{L}}))[\p{{L}}\p{{M}}]++"
# Kana and Chinese characters are written without spaces, so each is a token.
_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
_SYMBOLS = "$€£¥₹%°"
_TOKEN_PATTERN = "|".join(
    [
        r"[a-z][\p{L}\p{M}]*+",
        rf"{_NAME_WORD}(?: {_NAME_WORD}){{0,2}}",
        rf"[{_CJK_RANGES}{_SYMBOLS}]",
        r"[\p{L}\p{M}]++",
        r"[0-9]++(?:[.,][0-9]++)*+",
    ]
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    id_column: str = "doc_id",
    text_column: str = "text",
    broadcast_windows: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """Add ``leaks`` and ``contaminated``, given a ``benchmark`` of ``item_id`` and ``text``.

    A document leaks an item if its matching windows cover ``min_tokens`` of the item's tokens, or
    all of a shorter item. Punctuation and whitespace are ignored, and uppercase or lowercase copies
    are also detected. ``leaks`` lists ``item_id``, ``matched_tokens`` and whether the item was
    ``reparameterised``. A passage counts for every family it matches. Within a family, it is
    attributed to the item it copies, or otherwise to the item that contains its rarest window, with
    ties broken by lowest id. ``matched_tokens`` never exceeds the number of document tokens in the
    match, even if the item repeats itself.

    Null or empty text has no leaks, and an empty benchmark flags no documents. Each row is
    evaluated on its own text, even if ids are null or duplicated on either side. Empty input
    produces an empty result.
    """
    if window < MIN_WORDS:
        raise ValueError(f"a window has at least {MIN_WORDS} tokens")
    variants = materialize(_build_item_variants(benchmark))
    item_windows = materialize(_build_item_windows(variants, window))
    window_count, widths = item_windows.agg(
        F.count("*"), F.collect_set("width")
    ).first()
    lookup = item_windows.select(
        *alias_columns(known=F.col("shape"), required=F.col("required"))
    ).distinct()
    lookup = F.broadcast(lookup) if window_count <= broadcast_windows else lookup

    join_key = row_key(id_column, text_column)
    texts = docs.select(*alias_columns(row=join_key, text=text_or_empty(text_column)))
    doc_windows = _explode_windows(
        _extract_templates(texts), F.lit(sorted(widths) or [window])
    )
    join_condition = (F.col("shape") == F.col("known")) & _has_required_slots()
    hits = doc_windows.join(lookup, join_condition, "left_semi")
    passages = materialize(
        _merge_hits_into_passages(
            hits.select("row", "width", "place", "shape", "values")
        )
    )

    # Materialize both sides so that AQE can split the skewed join on a very common passage.
    distinct_passages = passages.select("passage", "windows").distinct()
    copies = _build_full_copy_lookup(variants, window)
    matches = materialize(
        _compute_alignment_coverage(
            _alignments(distinct_passages, item_windows), copies, min_tokens
        )
    )
    key_column = make_unique_name("_row", docs.columns)
    leaks_column = make_unique_name("_leaks", docs.columns)
    leaks = _leaks(passages.drop("windows").join(matches, "passage")).toDF(
        key_column, leaks_column
    )
    output_columns = {
        "leaks": or_empty(F.col(leaks_column)),
        "contaminated": F.isnotnull(leaks_column),
    }
    joined = docs.withColumn(key_column, join_key).join(
        materialize(leaks), key_column, "left"
    )
    return (
        joined.select(*map(column, docs.columns), leaks_column)
        .withColumns(output_columns)
        .drop(leaks_column)
    )


def _extract_templates(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``template`` and ``slots`` arrays. Plain words have a null slot."""
    units = [*words.UNITS, *(f"{unit}s" for unit in words.UNITS), *_SYMBOLS]

    def to_template_entry(token: Column, lowered: Column) -> Column:
        is_listed = lowered.isin(units + words.NUMBER_WORDS + words.GIVEN_NAMES)
        placeholder = F.when(lowered.isin(units), UNIT).when(
            lowered.isin(words.NUMBER_WORDS), NUMBER
        )
        return (
            F.when(is_listed, placeholder.otherwise(NAME))
            .when(lowered.between("0", ":"), NUMBER)
            .when((token != lowered) & token.rlike(rf"\A{_NAME_WORD}"), NAME)
            .otherwise(lowered)
        )

    def to_slot_value(entry: Column, lowered: Column) -> Column:
        return F.when(entry == UNIT, F.rtrim(lowered, F.lit("s"))).when(
            entry != lowered, lowered
        )

    return (
        texts.withColumn(
            "tokens", F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0)
        )
        .withColumn("folded", F.transform("tokens", lambda token: F.lower(token)))
        .withColumn("template", F.zip_with("tokens", "folded", to_template_entry))
        .withColumn("slots", F.zip_with("template", "folded", to_slot_value))
        .drop("text", "tokens", "folded")
    )


def _explode_windows(templates: DataFrame, widths: Column) -> DataFrame:
    """Explode templates into one row per sliding window.

    Adds ``width``, the start position ``place``, ``entries``, their hash ``shape``, and ``values``.
    """
    last_start = F.size("template") - F.col("width") + 1
    exploded = templates.withColumn("width", F.explode(widths)).withColumn(
        "place", F.explode(F.when(last_start > 0, F.sequence(F.lit(1), last_start)))
    )
    entries, values = (
        F.slice(name, "place", "width") for name in ("template", "slots")
    )
    return exploded.withColumns(
        {"entries": entries, "shape": F.xxhash64(entries), "values": values}
    )


def _build_item_variants(benchmark: DataFrame) -> DataFrame:
    """Return the distinct case variants of the items: original, lowercase and uppercase.

    ``roles`` assigns the same number to slots with the same value, and 0 to plain words.
    ``outline`` is the hash of the original text's template and roles. Variants in a ``family``
    have the same ``roles`` and ``outline``.
    """
    text = text_or_empty("text")
    originals = _extract_templates(
        benchmark.select("item_id", *alias_columns(text=text, given=text))
    )
    case_variants = F.explode(F.array("given", F.lower("given"), F.upper("given")))
    roles = F.transform(
        "slots", lambda slot: F.coalesce(F.array_position("slots", slot), F.lit(0))
    )
    with_outline = originals.withColumn("outline", F.xxhash64("template", roles))
    variant_texts = with_outline.select(
        "item_id", "outline", case_variants.alias("text")
    )
    return (
        _extract_templates(variant_texts)
        .groupBy("outline", "template", "slots")
        .agg(*alias_columns(item_id=F.min("item_id"), length=F.max(F.size("template"))))
        .filter(F.col("length") >= MIN_WORDS)
        .withColumn("roles", roles)
        .withColumn("family", F.xxhash64("outline", "roles"))
    )


def _build_item_windows(variants: DataFrame, window: int) -> DataFrame:
    """Return each family's distinct windows with their variant count (``holders``) and lowest id.

    ``required`` is the hash of the slot values if the item has too few plain words to allow
    substitutions, and null otherwise.
    """
    is_fixed = _count_plain_words("slots") < MIN_WORDS
    return (
        _explode_windows(
            variants.withColumn("is_fixed", is_fixed),
            F.array(F.least("length", F.lit(window))),
        )
        .withColumns(
            {"item_place": F.col("place"), "roles": F.slice("roles", "place", "width")}
        )
        .groupBy(*_SHARED_COLUMNS, "is_fixed", F.col("values").alias("item_values"))
        .agg(*alias_columns(holders=F.count("*"), item_id=F.min("item_id")))
        .withColumn("required", F.when(F.col("is_fixed"), F.xxhash64("item_values")))
    )


def _count_plain_words(slots_column: str) -> Column:
    return F.size(slots_column) - F.size(F.array_compact(slots_column))


def _build_full_copy_lookup(variants: DataFrame, window: int) -> DataFrame:
    """Map the hash of a full copy of each variant (``wording``) to its item (``original``)."""
    width = F.least("length", F.lit(window))

    def build_hit(position: Column) -> Column:
        entries, values = (
            F.slice(name, position, width) for name in ("template", "slots")
        )
        return F.struct(F.xxhash64(entries), values)

    hits = F.transform(F.sequence(F.lit(1), F.col("length") - width + 1), build_hit)
    original = _source(F.lit(0), F.col("item_id"))
    return variants.select(
        "family", *alias_columns(wording=F.xxhash64(hits), original=original)
    )


def _source(rivals: Column, item_id: Column) -> Column:
    """Build a sortable struct for a candidate source item. The minimum is the most likely source."""
    return record(rivals=rivals.cast("bigint"), item_id=item_id)


def _has_required_slots() -> Column:
    return F.isnull("required") | (F.col("required") == F.xxhash64("values"))


def _merge_hits_into_passages(hits: DataFrame) -> DataFrame:
    """Merge each document's adjacent hits into passages: ``start``, ``windows`` and their hash."""
    window_spec = Window.partitionBy("row", "width").orderBy("place")
    with_run_id = hits.distinct().withColumn(
        "run", F.col("place") - F.row_number().over(window_spec)
    )
    runs = with_run_id.groupBy("row", "width", "run").agg(
        *alias_columns(start=F.min("place"), windows=_collect_ordered_hits())
    )
    return runs.select(
        "row", "start", "windows", F.xxhash64("windows").alias("passage")
    )


def _collect_ordered_hits() -> Column:
    """Collect the ``shape`` and ``values`` of a run's windows, ordered by position."""
    sorted_hits = F.sort_array(F.collect_list(F.struct("place", "shape", "values")))
    return F.transform(sorted_hits, lambda hit: hit.dropFields("place"))


def _alignments(passages: DataFrame, items: DataFrame) -> DataFrame:
    """Return each run of windows that a passage shares with a family, from ``start`` to ``end``.

    ``aligned`` and ``verbatim`` list item token positions, which equal the passage positions plus
    ``offset``. ``wording`` is the hash of the run. Results are independent of other families that
    match nearby.

    A window is a *strong* match if it is verbatim or has enough plain words by itself. Runs of
    strong windows (``all_firm``) are always kept. A *loose* run also includes the other windows,
    and is kept if it is consistent and has enough plain words overall.
    """
    family_windows = items.groupBy(*_SHARED_COLUMNS).agg(
        *alias_columns(
            first=F.min(F.struct("item_id", "item_values")), members=F.sum("holders")
        )
    )
    window_keys = ["family", "item_place", "shape"]
    verbatim_lookup = items.select(
        F.xxhash64(*window_keys, "item_values").alias("spelling"),
        _source(F.col("holders"), F.col("item_id")).alias("holder"),
    )
    window_pairs = (
        passages.select("passage", F.posexplode("windows").alias("place", "window"))
        .select("passage", "place", "window.*")
        .join(family_windows, "shape")
        .select("*", "first.*", F.xxhash64(*window_keys, "values").alias("spelling"))
        .join(verbatim_lookup, "spelling", "left")
    )
    is_verbatim = F.isnotnull("holder")
    slots = F.arrays_zip("entries", "roles", "item_values", "values")
    swaps = F.filter(slots, lambda swap: swap["values"].isNotNull())
    positions = F.sequence("item_place", F.col("item_place") + F.col("width") - 1)
    plain_positions = F.filter(
        positions, lambda _, index: F.isnull(F.get("values", index))
    )
    is_strong = is_verbatim | (_count_plain_words("values") >= MIN_WORDS)
    is_valid_run = F.col("consistent") & (F.col("plain_words") >= MIN_WORDS)
    alignment_keys = ["passage", "family", "offset", "is_loose"]
    run_id = F.col("place") - F.row_number().over(
        Window.partitionBy(*alignment_keys).orderBy("place")
    )
    return (
        window_pairs.withColumn("is_loose", F.explode(F.lit([False, True])))
        .filter(F.col("is_loose") | is_strong)
        .withColumn("offset", F.col("item_place") - F.col("place"))
        .withColumn("run", run_id)
        .groupBy(*alignment_keys, "run", "outline", "length")
        .agg(
            *alias_columns(
                start=F.min("place"),
                end=F.max("place"),
                wording=F.xxhash64(_collect_ordered_hits()),
                swaps=_collect_distinct_elements(
                    F.transform(swaps, lambda swap: swap.dropFields("item_values"))
                ),
                changed=F.bool_or(~is_verbatim & F.exists(swaps, _is_changed_value)),
                all_firm=F.bool_and(is_strong),
                plain_words=F.size(_collect_distinct_elements(plain_positions)),
                aligned=_collect_distinct_elements(positions),
                verbatim=_collect_distinct_elements(F.when(is_verbatim, positions)),
                source=F.min(
                    F.coalesce("holder", _source(F.col("members"), F.col("item_id")))
                ),
            )
        )
        .withColumn("consistent", _is_one_to_one(F.col("swaps")))
        .filter(~F.col("is_loose") | (is_valid_run & ~F.col("all_firm")))
    )


def _compute_alignment_coverage(
    alignments: DataFrame, copies: DataFrame, min_tokens: int
) -> DataFrame:
    """Compute each alignment's token positions in the item (``covered``) and passage (``spent``).

    An alignment nested in another with the same outline matches the same words in a different case
    variant or at a different position in the item. It contributes its tokens, but the outer
    alignment determines ``source`` and ``reparameterised``. It is treated as inconsistent if the
    outer alignment is.
    """
    preceding_rows = (
        Window.partitionBy("passage", "outline")
        .orderBy(
            "start",
            F.desc("end"),
            F.desc("consistent"),
            "changed",
            "source",
            "family",
            "offset",
        )
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def is_nested_in(outer_condition: Column) -> Column:
        max_end = F.max(F.when(outer_condition, F.col("end"))).over(preceding_rows)
        return F.coalesce(max_end >= F.col("end"), F.lit(False))

    is_consistent = F.col("consistent")
    is_outer = F.col("is_outer")
    is_valid = F.col("holds")
    flagged = (
        alignments.join(copies, ["wording", "family"], "left")
        .withColumn("source", F.coalesce("original", "source"))
        .withColumn("is_outer", ~is_nested_in(F.lit(True)))
        .withColumn("holds", is_consistent & ~is_nested_in(~is_consistent))
    )
    covered = F.when(is_valid, F.col("aligned")).otherwise(F.col("verbatim"))
    return flagged.select(
        "passage",
        "outline",
        "family",
        *alias_columns(
            source=F.when(is_outer, F.col("source")),
            reparameterised=is_outer & is_valid & F.col("changed"),
            needed=F.least("length", F.lit(min_tokens)),
            covered=covered,
            spent=F.transform(covered, lambda position: position - F.col("offset")),
        ),
    )


def _collect_distinct_elements(arrays: Column) -> Column:
    """Collect the distinct elements of arrays that belong to one benchmark item."""
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _is_changed_value(swap: Column) -> Column:
    """Check whether a slot value changed.

    A name that was merely tokenized together with an adjacent capitalized word is unchanged.
    """
    new, old = (
        F.format_string(" %s ", swap[name]) for name in ("values", "item_values")
    )
    return ~new.contains(old)


def _is_one_to_one(swaps: Column) -> Column:
    originals = F.transform(
        swaps, lambda swap: F.struct(swap["entries"], swap["roles"])
    )
    new_names = F.filter(swaps, lambda swap: swap["entries"] == NAME)["values"]
    has_single_replacement = F.size(F.array_distinct(originals)) == F.size(swaps)
    return has_single_replacement & (
        F.size(F.array_distinct(new_names)) == F.size(new_names)
    )


def _leaks(matches: DataFrame) -> DataFrame:
    """Return, per contaminated document, the items whose combined coverage meets the threshold.

    A match that is too short by itself, or has no source, is attributed to the document's most
    likely item with that outline. All fragments of a family are therefore combined before the
    threshold is applied.
    """
    best_source = F.min("source").over(Window.partitionBy("row", "outline"))
    match_source = F.when(F.size("covered") >= F.col("needed"), F.col("source"))
    any_changed = F.bool_or("reparameterised").over(
        Window.partitionBy("row", "outline", "item_id")
    )
    doc_positions = F.transform("spent", lambda position: position + F.col("start"))
    token_count = F.least(
        F.size(_collect_distinct_elements(F.col("covered"))),
        F.size(_collect_distinct_elements(doc_positions)),
    )
    per_variant = (
        matches.withColumn("item_id", F.coalesce(match_source, best_source)["item_id"])
        .withColumn("changed", any_changed)
        .groupBy("row", "outline", "item_id", "family", "needed", "changed")
        .agg(token_count.alias("tokens"))
    )
    per_item = (
        per_variant.filter("tokens >= needed")
        .groupBy("row", "item_id")
        .agg(
            *alias_columns(
                matched_tokens=F.max("tokens"), reparameterised=F.bool_and("changed")
            )
        )
    )
    leak = F.struct("item_id", "matched_tokens", "reparameterised")
    return per_item.groupBy("row").agg(F.sort_array(F.collect_list(leak)))
