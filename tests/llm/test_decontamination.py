"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

from tests.llm.support import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wearline.llm.decontamination import drop_contaminated, flag_contaminated
from wearline.sources.tables import create_small_dataframe

QUESTION = "{} walks {} {} to the mill and {} carries {} sacks back, so how far has {} gone after the {} trips?"
ORIGINAL = QUESTION.format("Ada", 3, "miles", "Ben", 12, "Ada", 12)
ITEMS = [
    (1, ORIGINAL),
    (1, ORIGINAL),
    (2, generate_text(60, "item")),
    (3, "what does the miller grind"),
    (4, "yes"),
    (5, None),
]
ITEMS += [(6, "1 2 3 4 5 6 7 8 9 10 11 12 13 14")]
# Each case is (text, id of the leaked benchmark item, whether the item was reparameterised).
CASES = [
    (ORIGINAL, 1, False),
    (ORIGINAL.upper().replace(" ", "!!\n"), 1, False),
    (ORIGINAL.title(), 1, False),
    (QUESTION.format("Cleo", "4.5", "km", "Dev", "seven", "Cleo", "seven"), 1, True),
    (QUESTION.format("Ben", 3, "miles", "Ada", 3, "Ben", 3), 1, True),
    (QUESTION.format("Cleo", 4, "km", "Dev", 7, "Eli", 7), None, False),
    (QUESTION.format("Cleo", 4, "km", "Dev", 7, "Cleo", 8), None, False),
    (QUESTION.format("Cleo", 4, "km", "Cleo", 7, "Cleo", 7), None, False),
    (" ".join(generate_text(60, "item").split()[20:33]), 2, False),
    (" ".join(generate_text(60, "item").split()[20:30]), None, False),
    ("What does the miller grind?", 3, False),
    ("yes", None, False),
    (ITEMS[-1][1], 6, False),
    (" ".join(map(str, range(50, 90))), None, False),
]


def create_benchmark_df(spark, items=ITEMS):
    return with_conflicting_columns(
        create_small_dataframe(spark, items, "item_id long, text string")
    )


def test_flags_variants_only_when_substitutions_are_consistent(spark, either_join):
    rows = [
        (i, f"{generate_text(20_000 if i == 3 else 20, i)} . {case[0]} . ending")
        for i, case in enumerate(CASES)
    ]
    result = sorted(
        flag_contaminated(
            create_documents_df(spark, rows), create_benchmark_df(spark)
        ).collect()
    )
    assert [(row.item_id, row.reparameterised) for row in result] == [
        case[1:] for case in CASES
    ]
    assert [row.contaminated for row in result] == [
        case[1] is not None for case in CASES
    ]
    assert (result[0].coverage, result[8].coverage) == (1.0, 13 / 60)


def test_drops_only_contaminated_rows_with_null_or_duplicate_ids(spark):
    docs = create_documents_df(
        spark,
        [
            *make_edge_case_rows(),
            (None, ORIGINAL),
            (900, ORIGINAL),
            (7, ORIGINAL),
            (7, ORIGINAL),
        ],
    )
    clean_df = drop_contaminated(docs, create_benchmark_df(spark))
    assert clean_df.columns == docs.columns
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(
        make_edge_case_rows()
    )


def test_empty_corpus_or_benchmark_flags_nothing(spark):
    assert flag_contaminated(
        create_documents_df(spark, []), create_benchmark_df(spark)
    ).isEmpty()
    assert (
        not flag_contaminated(
            create_documents_df(spark, [(1, ORIGINAL)]), create_benchmark_df(spark, [])
        )
        .first()
        .contaminated
    )
