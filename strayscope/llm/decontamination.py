"""Detect benchmark contamination in a corpus, including copies with changed numbers, names or units.

Documents and benchmark items are canonicalised into templates and joined on sliding-window hashes.
Windows that match at the same offset form an alignment. Its placeholders must be bound consistently:
a value repeated in the item is also repeated in the document, and distinct names stay distinct.

Only built-in SQL functions are used. Windows are pruned by a Bloom filter of the benchmark before any
shuffle, and boilerplate is joined separately to avoid a cross product of the documents and items using it.
"""

import sys
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    lower,
    size,
    xxhash64,
)

from strayscope.functions.expressions import aggregate, with_columns
from strayscope.llm.columns import (
    left_join_sparse,
    row_key,
    unique_column_name,
    text_column,
)
from strayscope.llm.templates import (
    NAME,
    canonicalise,
    is_placeholder,
    tokenise_literals,
)
from strayscope.operators.lookup import lookup_join, materialise
from strayscope.settings import SMALL_TABLE_ROWS
from strayscope.sources.workspace import materialize

# Maximum number of 64-bit words in the Bloom filter, regardless of benchmark size.
_BLOOM_N_WORDS = 1 << 21
_BLOOM_WORD_INDEX = f"pmod(window, {_BLOOM_N_WORDS})"
_BLOOM_BIT_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(window, {shift}) & 63))" for shift in (32, 40, 48)
)
_N_SALTS = 16
# Windows with more benchmark occurrences than this are frequent. Affects only the query plan, never the result.
_FREQUENT_WINDOW_THRESHOLD = 32


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a document to a benchmark item. Sizes are in tokens.

    An alignment with fewer than ``min_literals`` literal words is too generic as a template, so only
    its verbatim windows count. The same applies below ``min_consistency``. An item shorter than
    ``window`` may differ in numbers and units, but not in names, which identify its subject. A match
    must cover ``min_matched`` tokens of the item, or a ``min_coverage`` fraction of it.

    Items with fewer than ``min_item`` words never match. For this limit, each word of a name and
    each character of a script written without spaces counts separately.
    """

    window: int = 8
    min_literals: int = 4
    min_item: int = 5
    min_consistency: float = 0.75
    min_matched: int = 13
    min_coverage: float = 0.7

    @property
    def is_enough(self) -> str:
        """SQL predicate for whether ``matched`` tokens meet the match threshold for an item of ``n_tokens``."""
        return f"(matched >= least({self.min_matched}, {self.min_coverage} * n_tokens))"


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    rules: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return one row per document and matching item of ``benchmark (item_id, text)``.

    The columns are the document ``key`` (with its id in ``key.id``), ``item_id``, the item's
    ``matched_tokens``, the matched fraction as ``coverage``, and a ``reparameterised`` flag.
    Duplicate rows in either table count once, and items with identical text use their smallest id.
    """
    texts = docs.select(
        row_key(doc_id, text).alias("key"), text_column(text).alias("text")
    )
    variants = _item_case_variants(benchmark)
    alignments = _find_alignments(canonicalise(texts), canonicalise(variants), rules)
    if not (short_items := _tokenise_short_items(variants, rules)).isEmpty():
        exact_rules = replace(
            rules,
            window=rules.min_item,
            min_literals=0,
            min_matched=sys.maxsize,
            min_coverage=1,
        )
        exact_matches = _find_alignments(
            tokenise_literals(texts), short_items, exact_rules
        ).where("size(covered) = n_tokens")
        alignments = alignments.unionByName(exact_matches)

    variant_stats = aggregate(
        alignments,
        ["key", "item_id", "form", "n_tokens"],
        {
            "matched": "size(array_distinct(flatten(collect_set(covered))))",
            "changed": "bool_or(changed)",
        },
    )
    matches = variant_stats.where(rules.is_enough)
    best_expr = "max(struct(matched / n_tokens AS coverage, matched AS matched_tokens, changed AS reparameterised))"
    return aggregate(matches, ["key", "item_id"], {"best": best_expr}).select(
        "key", "item_id", "best.*"
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    rules: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` matched, and the best match's ``item_id``, ``coverage`` and ``reparameterised``.

    The best match has the highest coverage, with ties broken by smallest id. Clean rows get a null
    item and a coverage of 0. Each row is evaluated on its own text, even if its id is null or
    duplicated. An empty benchmark flags nothing.
    """
    matches = find_benchmark_matches(
        docs, benchmark, doc_id=doc_id, text=text, rules=rules
    )
    best_expr = (
        "min(struct(-coverage AS shortfall, item_id, coverage, reparameterised))"
    )
    doc_stats = aggregate(matches, ["key"], {"n_items": "count(*)", "best": best_expr})
    flags = doc_stats.selectExpr(
        "key", "true AS contaminated", "n_items", "best.*"
    ).drop("shortfall")
    clean_values = {
        "contaminated": False,
        "n_items": 0,
        "coverage": 0.0,
        "reparameterised": False,
    }
    defaults = {
        name: coalesce(name, lit(value)) for name, value in clean_values.items()
    }
    return left_join_sparse(docs, row_key(doc_id, text), flags).withColumns(defaults)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    rules: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, leaving the rest unchanged."""
    flag_col = unique_column_name(docs, "_leaks")
    matches = find_benchmark_matches(
        docs, benchmark, doc_id=doc_id, text=text, rules=rules
    )
    flagged = left_join_sparse(
        docs,
        row_key(doc_id, text),
        matches.select("key", lit(True).alias(flag_col)).distinct(),
    )
    return flagged.where(col(flag_col).isNull()).drop(flag_col)


def _item_case_variants(benchmark: DataFrame) -> DataFrame:
    """Return the original and lowercase variants of each item, so that lowercased copies also match."""
    original_text = text_column("text")
    variants = benchmark.select(
        "item_id", explode(array(original_text, lower(original_text))).alias("text")
    )
    return aggregate(variants, ["text"], {"item_id": "min(item_id)"}).withColumn(
        "form", xxhash64("text")
    )


def _tokenise_short_items(variants: DataFrame, rules: MatchConfig) -> DataFrame:
    """Tokenise as literals the items whose names or unspaced clauses leave too few tokens to match reliably.

    In a copy, the first and last tokens may merge with the surrounding text, so their windows no longer match.
    """
    templates = canonicalise(variants.withColumn("written", col("text")))
    with_counts = with_columns(
        templates, {"n_tokens": "size(template)", "matched": "size(template) - 2"}
    )
    short_items = with_counts.where(
        f"matched < {max(rules.window, rules.min_item)} OR NOT {rules.is_enough}"
    )
    tokenised = tokenise_literals(
        short_items.selectExpr("item_id", "form", "n_tokens", "written AS text")
    )
    return tokenised.where(
        f"size(template) >= greatest(n_tokens + 1, {rules.min_item})"
    )


def _find_alignments(
    texts: DataFrame, variants: DataFrame, rules: MatchConfig
) -> DataFrame:
    """Align tokenised documents with tokenised benchmark items."""
    item_windows = materialize(_item_windows(variants, rules))
    width_counts = item_windows.groupBy(size("template")).count().collect()
    doc_windows = _bloom_filter_windows(
        _hash_windows(texts, [width for width, _ in width_counts], rules), item_windows
    )
    doc_windows = doc_windows.selectExpr(
        "key", "window", "at AS doc_at", "slice(fillers, at, width) AS doc_fillers"
    )
    use_broadcast = sum(
        n_windows for _, n_windows in width_counts
    ) <= SMALL_TABLE_ROWS.of(texts.sparkSession)
    return _alignments(
        _find_candidate_matches(doc_windows, item_windows, rules, use_broadcast), rules
    )


def _item_windows(variants: DataFrame, rules: MatchConfig) -> DataFrame:
    """Return the hashed windows of each item. ``bare`` marks template windows that contain only placeholders."""
    n_words = f"size(filter(template, element -> NOT {is_placeholder('element')}))"
    with_counts = with_columns(
        variants, {"n_tokens": "size(template)", "n_words": n_words}
    )
    windows = _hash_windows(
        with_counts,
        [f"greatest(least(n_tokens, {rules.window}), {rules.min_item})"],
        rules,
    )
    sliced = with_columns(
        windows, {name: f"slice({name}, at, width)" for name in ("template", "fillers")}
    )
    valid_windows = sliced.where(
        f"n_words >= {rules.min_literals} OR window = xxhash64(fillers)"
    )
    bare_expr = f"n_literals < least(1, {rules.min_literals}) AND window != xxhash64(fillers) AS bare"
    return valid_windows.selectExpr(
        "window", "item_id", "form", "n_tokens", "at", "template", "fillers", bare_expr
    )


def _hash_windows(
    texts: DataFrame, widths: list[int | str], rules: MatchConfig
) -> DataFrame:
    """Return one row per window hash, with the ``width``, start position ``at`` and hash ``window``.

    Short or placeholder-heavy windows are hashed by their values as well as by their template.
    """
    template = "slice(template, at, width)"
    values = "slice(fillers, at, width)"
    is_full_width = f"width >= {rules.window}"
    has_min_literals = f"n_literals >= {rules.min_literals}"
    hashes = f"""CASE
        WHEN {is_full_width} AND {has_min_literals} THEN array(xxhash64({template}))
        WHEN {is_full_width} THEN array(xxhash64({values}), xxhash64({template}))
        WHEN {has_min_literals} THEN array_distinct(array(xxhash64({values}), xxhash64(slice(named, at, width))))
        ELSE array(xxhash64({values})) END"""
    template_with_names = f"IF({is_full_width}, NULL, zip_with(template, fillers, (kind, filler) -> IF(kind = {NAME}, filler, kind)))"
    return (
        texts.selectExpr(
            "*",
            f"transform(template, element -> {is_placeholder('element')}) AS slotted",
        )
        .selectExpr(
            "*",
            f"explode(array({', '.join(map(str, widths or [rules.window]))})) AS width",
        )
        .selectExpr("*", f"{template_with_names} AS named")
        .selectExpr(
            "*",
            "explode(IF(size(template) >= width, sequence(1, size(template) - width + 1), NULL)) AS at",
        )
        .selectExpr(
            "*", "size(array_remove(slice(slotted, at, width), true)) AS n_literals"
        )
        .selectExpr("*", f"explode({hashes}) AS window")
    )


def _bloom_filter_windows(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Prune document windows with a Bloom filter of the item windows. There are no false negatives."""
    bloom_words = aggregate(
        with_columns(item_windows, {"word": _BLOOM_WORD_INDEX}),
        ["word"],
        {"bits": f"bit_or({_BLOOM_BIT_MASK})"},
    )
    return doc_windows.join(
        broadcast(bloom_words),
        expr(f"word = {_BLOOM_WORD_INDEX} AND ({_BLOOM_BIT_MASK}) & ~bits = 0"),
    )


def _find_candidate_matches(
    doc_windows: DataFrame,
    item_windows: DataFrame,
    rules: MatchConfig,
    use_broadcast: bool,
) -> DataFrame:
    """Return the matching windows of each candidate document-item pair.

    An item's placeholder-only windows are treated as boilerplate. So are its frequent windows, if
    the combined coverage of both kinds is below the match threshold. Boilerplate is looked up only
    in documents that match one of the item's other windows.
    """
    window_counts = aggregate(
        item_windows, ["window"], {"n_uses": "count(*)", "bare": "bool_or(bare)"}
    )
    common_hashes = materialise(
        window_counts.where(f"bare OR n_uses > {_FREQUENT_WINDOW_THRESHOLD}").select(
            "window"
        )
    )
    if common_hashes.isEmpty():
        return _join_windows(doc_windows, item_windows, use_broadcast)
    common_windows = lookup_join(item_windows, common_hashes, ["window"], "semi")
    n_matched = "size(array_distinct(flatten(collect_list(sequence(at, at + size(template) - 1)))))"
    below_threshold = aggregate(
        common_windows, ["form", "n_tokens"], {"matched": n_matched}
    ).where(f"NOT {rules.is_enough}")
    boilerplate = materialize(
        common_windows.where("NOT bare")
        .join(below_threshold, "form", "semi")
        .unionByName(item_windows.where("bare"))
    )

    doc_windows = materialize(doc_windows.distinct())
    selective_hits = _join_windows(
        doc_windows,
        item_windows.join(boilerplate, ["form", "at", "window"], "anti"),
        use_broadcast,
    )
    boilerplate_candidates = lookup_join(
        selective_hits.select("key", "form").distinct(), boilerplate, ["form"]
    )
    return selective_hits.unionByName(
        boilerplate_candidates.join(doc_windows, ["key", "window"])
    )


def _join_windows(
    doc_windows: DataFrame, item_windows: DataFrame, use_broadcast: bool
) -> DataFrame:
    if use_broadcast:
        return doc_windows.join(broadcast(item_windows), "window")
    salted_docs = with_columns(
        doc_windows, {"salt": f"int(pmod(xxhash64(key), {_N_SALTS}))"}
    )
    replicated_items = with_columns(
        item_windows, {"salt": f"explode(sequence(0, {_N_SALTS - 1}))"}
    )
    return salted_docs.join(replicated_items, ["window", "salt"]).drop("salt")


def _alignments(hits: DataFrame, rules: MatchConfig) -> DataFrame:
    """Compute the ``covered`` item positions and whether a placeholder ``changed``, per document, item and offset.

    Each group contains each window of its item at most once.
    """
    tokens = """transform(template, (kind, i) ->
        struct(at + i AS place, kind AS kind, fillers[i] AS original, doc_fillers[i] AS found))"""
    groups = aggregate(
        with_columns(hits, {"shift": "doc_at - at", "tokens": tokens}),
        ["key", "item_id", "form", "n_tokens", "shift"],
        {
            "tokens": "array_distinct(flatten(collect_set(tokens)))",
            "verbatim": "flatten(collect_set(tokens.place) FILTER (WHERE fillers = doc_fillers))",
        },
    )
    with_placeholders = with_columns(
        groups, {"slots": f"filter(tokens, token -> {is_placeholder('token.kind')})"}
    )
    bindings = "array_distinct(transform(slots, slot -> struct(slot.kind, slot.original, slot.found)))"
    doc_names = f"filter(bindings, binding -> binding.kind = {NAME}).found"
    with_counts = with_columns(
        with_columns(with_placeholders, {"bindings": bindings}),
        {
            "kept": "size(slots) - size(bindings)",
            "split": "size(bindings) - size(array_distinct(bindings.original))",
            "merged": f"size({doc_names}) - size(array_distinct({doc_names}))",
        },
    )
    has_min_literals = f"size(tokens) - size(slots) >= {rules.min_literals}"
    is_consistent = f"{has_min_literals} AND kept >= {rules.min_consistency} * (kept + split + merged)"
    # Ignore names at either end of an item: they may simply have merged with adjacent capitalised words.
    is_changed = f"slot.original != slot.found AND NOT (slot.kind = {NAME} AND slot.place IN (1, n_tokens))"
    result_columns = {
        "covered": f"IF({is_consistent}, tokens.place, verbatim)",
        "changed": f"{is_consistent} AND exists(slots, slot -> {is_changed})",
    }
    return with_columns(with_counts, result_columns)
