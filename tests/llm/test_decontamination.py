import re

import pytest

from strayscope.llm import decontamination, queries
from strayscope.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    flag_contamination,
)
from strayscope.settings import SMALL_TABLE_ROWS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tests.tables import physical_plan, run_sql

# Synthetic benchmark questions.
QUESTION_TEMPLATE = "{0} buys {1} {2} of flour and gives some to {3}. How many {4} does {5} keep if {6} bakes {7} loaves with it?"
QUESTION = QUESTION_TEMPLATE.format("Alice", 12, "kg", "Bob", "kg", "Alice", "Bob", 3)
ARITHMETIC_TEXT = "12 + 30 = 42, 7 + 8 = 15, 1 + 2 = 3, 9 + 9 = 18"
SHORT_QUESTION = "What is the capital of Peru?"

# Each case is (text, expected contaminated flag, expected reparameterised flag).
CASES = [
    (QUESTION, True, False),
    (
        f"{generate_text('ka', 50, 0)} {QUESTION} {generate_text('öl', 50, 0)}",
        True,
        False,
    ),
    (f"{generate_text('ka', 150_000, 0)} {QUESTION}", True, False),
    (f"Little {QUESTION}", True, False),
    (QUESTION.lower(), True, False),
    (QUESTION.upper().replace(" ", " |\n"), True, False),
    (QUESTION[:85], True, False),
    (QUESTION.replace("How", "Now tell me this. How"), True, False),
    (
        QUESTION_TEMPLATE.format(
            "Mary Jane",
            "2,500.5",
            "pounds",
            "Émile",
            "pounds",
            "Mary Jane",
            "Émile",
            "seven",
        ),
        True,
        True,
    ),
    (
        "Exercise\n"
        + QUESTION_TEMPLATE.format("Bob", 4, "kg", "Alice", "kg", "Bob", "Alice", 4),
        True,
        True,
    ),
    (
        QUESTION_TEMPLATE.format(
            "Carol", 5, "pounds", "Dan", "miles", "Eve", "Frank", 7
        ),
        False,
        False,
    ),
    (
        QUESTION_TEMPLATE.format("Carol", 5, "kg", "Dan", "kg", "Dan", "Carol", 7),
        False,
        False,
    ),
    (QUESTION_TEMPLATE.format(7, "Carol", "kg", 8, "kg", 7, 8, "Dan"), False, False),
    (QUESTION[:45], False, False),
    (" ".join(reversed(QUESTION.split())), False, False),
    (f"Some sums: {ARITHMETIC_TEXT}.", True, False),
    (" ".join(map(str, range(500))), False, False),
    (f"A quiz. {SHORT_QUESTION} Lima.", True, False),
    ("What is the capital of Chile?", False, False),
    *((text, False, False) for text in EDGE_CASE_TEXTS),
]


@pytest.fixture(scope="module")
def items(spark):
    df = documents(
        spark,
        [QUESTION, QUESTION, ARITHMETIC_TEXT, SHORT_QUESTION, "x", "", None],
        [7, 4, None, 9, 10, 11, 12],
    )
    return with_conflicting_columns(df.withColumnRenamed("doc_id", "item_id"))


@pytest.mark.parametrize("small_rows", [3, 1000])
def test_flags_copies_and_consistently_reparameterised_variants(
    spark, items, set_limit, small_rows
):
    set_limit(SMALL_TABLE_ROWS, small_rows)
    flagged_df = flag_contamination(
        with_conflicting_columns(documents(spark, [text for text, _, _ in CASES])),
        items,
    )
    actual = collect_sorted_rows(
        flagged_df,
        "doc_id",
        "contaminated",
        "reparameterised",
        "item_id",
        "coverage",
        "n_items",
        "key",
    )
    assert [row[:3] for row in actual] == [
        (i, *case[1:]) for i, case in enumerate(CASES)
    ]
    assert (actual[0][3:], actual[-1][3:]) == ((4, 1, 1, "mine"), (None, 0, 0, "mine"))


def test_filters_rows_with_null_or_duplicate_ids_independently(spark, items):
    docs = with_conflicting_columns(
        documents(
            spark,
            [QUESTION, "clean", QUESTION, QUESTION, None, None],
            [None, None, 1, 1, 1, 1],
        )
    )
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (1, None),
        (1, None),
        (None, "clean"),
    ]


@pytest.mark.parametrize("small_rows", [3, 10_000])
def test_common_phrase_counts_towards_coverage_without_generating_candidates(
    spark, monkeypatch, set_limit, small_rows
):
    set_limit(SMALL_TABLE_ROWS, small_rows)
    original_alignments = decontamination._alignments
    hit_counts = []
    monkeypatch.setattr(
        decontamination,
        "_alignments",
        lambda *args: hit_counts.append(args[0].count()) or original_alignments(*args),
    )
    phrase = "which of the following is the best answer to this"
    questions = [f"{phrase} {generate_text('öl', 20, seed)}" for seed in range(100)]
    texts = [
        questions[3],
        *(" ".join(questions[5].split()[:length]) for length in (13, 12)),
    ]
    texts += [f"{phrase} {generate_text('ka', 20, seed)}" for seed in range(100)]
    flagged_df = flag_contamination(
        documents(spark, texts), documents(spark, questions).toDF("item_id", "text")
    )
    assert collect_sorted_rows(
        flagged_df.where("contaminated"), "doc_id", "item_id", "coverage"
    ) == [(0, 3, 1), (1, 5, 13 / 30)]
    assert hit_counts[0] < 100


def test_matches_all_items_sharing_a_template(spark):
    variants = [
        QUESTION_TEMPLATE.format("Alice", amount, "kg", "Bob", "kg", "Alice", "Bob", 3)
        for amount in range(100, 140)
    ]
    flagged_df = flag_contamination(
        documents(spark, [QUESTION]), documents(spark, variants).toDF("item_id", "text")
    )
    assert collect_sorted_rows(flagged_df, "n_items", "item_id", "reparameterised") == [
        (40, 0, True)
    ]


def test_flags_copies_of_items_with_long_names_or_no_spaces(spark):
    # Synthetic benchmark questions.
    name_question = "Who was Martin Luther King Jr?"
    cjk_question = "秘鲁的首都是哪座城市？"
    items = documents(
        spark, [name_question, cjk_question, "New York City", "首都"]
    ).toDF("item_id", "text")
    copies = [
        f"A quiz. {name_question} A minister.",
        cjk_question,
        f"请问{cjk_question}利马。",
    ]
    clean_texts = [
        "Who was Martin Luther King Sr?",
        "智利的首都是哪座城市？",
        "New York City",
        *EDGE_CASE_TEXTS,
    ]
    flagged_df = flag_contamination(
        documents(spark, copies + clean_texts), items
    ).where("contaminated")
    actual = collect_sorted_rows(
        flagged_df, "doc_id", "item_id", "coverage", "reparameterised"
    )
    assert actual == [(0, 0, 1, False), (1, 1, 1, False), (2, 1, 1, False)]


def test_flags_variants_of_short_and_number_heavy_items(spark):
    # Synthetic benchmark questions.
    weight_question = (
        "Alice has {} kg and Bob has {} kg. What is {} kg plus {} kg?".format
    )
    mean_question = ("What is the mean of" + " {}," * 10).format
    sum_question = (
        "Add {} kg, {} kg and {} kg, {} kg to {} kg, {} kg or {} kg".lower().format
    )
    sqrt_question = "What is the square root of {}?".format
    items = documents(
        spark,
        [
            weight_question(12, 30, 12, 30),
            mean_question(*range(10)),
            sum_question(*range(7)),
            sqrt_question(144),
        ],
    )
    variants = [
        weight_question(5, 7, 5, 7),
        mean_question(*range(20, 30)),
        sum_question(*range(20, 27)),
        sqrt_question(169),
    ]
    clean_texts = [
        weight_question(5, 7, 8, 9),
        " ".join(map(str, range(20, 99))),
        "a list of" + " 77," * 10,
        sqrt_question("evil"),
    ]
    flagged_df = flag_contamination(
        documents(spark, variants + clean_texts), items.toDF("item_id", "text")
    )
    actual = collect_sorted_rows(
        flagged_df.where("contaminated"),
        "doc_id",
        "item_id",
        "coverage",
        "reparameterised",
    )
    assert actual == [(i, i, 1, True) for i in range(4)]


def test_handles_empty_tables(spark, items):
    docs = documents(spark, [QUESTION])
    assert collect_sorted_rows(
        flag_contamination(docs, items.limit(0)), "contaminated"
    ) == [(False,)]
    assert flag_contamination(docs.limit(0), items).collect() == []


def test_plan_tokenises_once_without_python_udfs_or_cross_joins(spark, items):
    plan = physical_plan(find_benchmark_matches(documents(spark, [QUESTION]), items))
    assert plan.count("regexp_extract_all") == 1 and not re.search(
        "Python|Pandas|InArrow|NestedLoop|Cartesian", plan
    )


def test_benchmark_contamination_is_consistent_with_ngram_overlap(spark, medium_dir):
    def extract_word_ngrams(text, n):
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}

    def find_overlapping_doc_ids(n):
        benchmark_ngrams = set().union(
            *(
                extract_word_ngrams(text, n)
                for text in run_sql(medium_dir, "FROM benchmark")["text"].to_pylist()
            )
        )
        docs = run_sql(medium_dir, "FROM documents").to_pylist()
        return {
            doc["doc_id"]
            for doc in docs
            if extract_word_ngrams(doc["text"], n) & benchmark_ngrams
        }

    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, medium_dir)
        .where("contaminated")
        .collect()
    }
    assert (
        set()
        < find_overlapping_doc_ids(15)
        <= flagged_ids
        <= find_overlapping_doc_ids(6)
    )
