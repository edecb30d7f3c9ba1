from __future__ import annotations

import random

import pytest

from petstar.llm.line_dedup import remove_repeated_lines


def plainly(docs: list[tuple[int, str]], min_words: int) -> dict[int, str]:
    """Every run of lines of every document against all earlier places."""
    lines = [(d, i, x.strip(" "), len(x.split())) for d, t in sorted(docs) for i, x in enumerate(t.split("\n"))]
    by_doc = {d: [x for x in lines if x[0] == d and x[3]] for d, _ in docs}
    seen: dict[tuple, tuple[int, int]] = {}
    cut = set()
    for d, own in sorted(by_doc.items()):
        for i in range(len(own)):
            for j in range(i + 1, len(own) + 1):
                run = own[i:j]
                if sum(x[3] for x in run) >= min_words:
                    origin = seen.setdefault(tuple(x[2] for x in run), (d, run[-1][1]))
                    if origin[0] != d or run[0][1] > origin[1]:
                        cut |= {(d, x) for x in range(run[0][1], run[-1][1] + 1)}
    return {d: "\n".join(x for i, x in enumerate(t.split("\n")) if (d, i) not in cut) for d, t in docs}


@pytest.mark.parametrize("seed", range(2))
def test_equals_comparing_all_runs(spark, seed):
    draw = random.Random(seed)
    pool = [" ".join(draw.choice("abcdefgh") for _ in range(draw.choice([1, 2, 3, 5, 12]))) for _ in range(25)]
    docs = []
    for d in range(60):
        rows = [draw.choice(pool + [""]) if draw.random() < 0.6 else f"own {d} {i}" for i in range(draw.randrange(1, 9))]
        if docs and draw.random() < 0.5:
            copied = draw.choice(docs)[1].split("\n")
            at = draw.randrange(len(copied))
            rows[1:1] = copied[at : at + 4]
        docs.append((d, "\n".join(rows)))
    got = dict(remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), 10).collect())
    assert got == plainly(docs, 10)
    assert got != dict(docs)


def test_odd_rows_keep_their_columns(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [
        (1, f"Head\n{passage}\nTail", 9, "x", 1),
        (1, f"Head\n{passage}\nTail", 9, "x", 1),
        (2, f"{passage}  ", 9, "y", None),
        (3, f"Own\n\n{passage}", 9, None, 3),
        (4, None, None, "z", 4),
        (5, "", 0, "z", 5),
        (None, "Short", 5, None, 6),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, content string, line int")
    got = remove_repeated_lines(docs)
    assert got.schema == docs.schema
    expected = rows[:2] + [(2, "", 0, "y", None), (3, "Own\n", 4, None, 3)] + rows[4:]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_white_space_around_lines_does_not_count(spark):
    lines = [" ".join(f"w{i}" for i in range(n, n + 20)) for n in (0, 20, 40)]
    rows = [(1, "\n".join(lines)), (2, "\r\n".join([*lines, "Own"])), (3, "\n".join(f"\t{x} \v\f" for x in lines))]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert dict(got.collect()) == {1: rows[0][1], 2: "Own", 3: ""}
