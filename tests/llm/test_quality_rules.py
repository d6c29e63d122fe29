import random
from collections import Counter

from herdflow.llm import line_frequency, queries, text_rules
from herdflow.llm.line_frequency import BoilerplateThresholds
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    split_on_whitespace,
    make_texts_df,
    write_tables,
)


def reference_quality_signals(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_equal_brute_force(spark):
    rng = random.Random(4)
    parts = ["a ", "A ", "é😀 ", "#|", "\n", "\r\n", "\t", "\u00a0", "\x1c"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, generate_text(1, 200_000)]
    for row in collect_by_id(
        text_rules.with_signals(make_texts_df(spark, texts))
    ).values():
        assert tuple(
            row[name] for name in text_rules.SIGNALS
        ) == reference_quality_signals(row["text"])


def test_line_frequency_counts_distinct_documents_per_host(spark):
    banner = generate_text("banner", 12)
    rows = [
        (i, f"{generate_text(i, 30)}\n\n{banner}, page {i}!", "news") for i in range(3)
    ]
    rows += [
        (3, f"{banner.upper()} page 9\nshort\n{banner} page 1", "news"),
        *(
            (10 + i, f"{generate_text(i, 30)}\n{banner} page 1", "at-limit")
            for i in range(3)
        ),
        *((20 + i, banner, "copies") for i in range(9)),
        *((30 + i, f"{banner}\n{generate_text(i, 30)}", None) for i in range(4)),
        (40, None, "news"),
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, source string"
    ).coalesce(2)
    actual = collect_by_id(
        line_frequency.remove_frequent_lines(
            docs_df, BoilerplateThresholds(max_documents=3)
        )
    )
    assert {i for i, row in actual.items() if row["removed_lines"]} == {
        0,
        1,
        2,
        3,
        30,
        31,
        32,
        33,
    }
    assert {i for i, row in actual.items() if row["depleted"]} == {3}
    assert (actual[3]["removed_lines"], actual[3]["removed_words"]) == ([0, 2], 28)
    cleaned = [actual[i]["clean_text"] for i in (0, 3, 20, 30, 40)]
    assert cleaned == [
        f"{generate_text(0, 30)}\n",
        "short",
        banner,
        generate_text(0, 30),
        None,
    ]


def test_quality_report_rejects_short_repetitive_and_mostly_boilerplate_documents(
    spark, tmp_path
):
    boilerplate = generate_text("terms", 80)
    texts = [
        generate_text(1, 50),
        generate_text(2, 49),
        generate_text(3, 30) + " la" * 30,
        generate_text(3, 30) + " la" * 31,
    ]
    texts += [
        f"{generate_text(4, 5)}\n{boilerplate}",
        *(f"{generate_text(i, 90)}\n{boilerplate}" for i in range(5, 10)),
    ]
    data_dir = write_tables(tmp_path, documents=enumerate(texts))
    actual = collect_by_id(queries.document_quality_rules(spark, data_dir))
    assert {i for i, row in actual.items() if row["base_failed"]} == {1, 3}
    assert {i for i, row in actual.items() if not row["kept"]} == {1, 3, 4}
