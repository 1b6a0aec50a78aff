"""Repeated line runs against a brute-force search for earlier copies."""

import random

from geoweft.llm.line_dedup import RANGES, _pair_ranks, remove_repeated_runs


def _expected(rows, min_words):
    """Delete a line if a run of lines with enough words around it began earlier in the corpus."""
    docs = {i: [x.strip() for x in (t or "").split("\n")] for i, t in rows}
    places = [(i, a) for i in sorted(docs) for a in range(len(docs[i]))]
    gone = set()
    for at, (i, a) in enumerate(places):
        longest = 0
        for j, b in places[:at]:
            n = 0
            while a + n < len(docs[i]) and b + n < len(docs[j]) and docs[i][a + n] == docs[j][b + n]:
                n += 1
            longest = max(longest, n)
        if sum(len(x.split()) for x in docs[i][a : a + longest]) >= min_words:
            gone |= {(i, x) for x in range(a, a + longest)}
    return {i: None if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if (i, n) not in gone) for i, t in rows}


def test_matches_brute_force(spark):
    rng = random.Random(8)
    pool = [" ".join(rng.choice("abcdefgh") for _ in range(rng.choice([0, 1, 2, 3, 5, 9]))) for _ in range(25)]
    passage = [f"shared passage line {i}" for i in range(7)]
    rows = []
    for i in range(40):
        lines = [rng.choice(pool) for _ in range(rng.randint(0, 12))]
        if i % 3 == 0:
            cut = rng.randint(0, 3)
            lines[2:2] = passage[cut : cut + rng.randint(2, 7)]
        rows.append((i, "\n".join(lines)))
    rows += [(50, None), (51, ""), (52, "\n".join(["same again"] * 30)), (53, rows[0][1]), (54, " " + rows[3][1] + " "), (55, "x\n" * 40)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, removed_lines string")
    for min_words in (1, 10, 17):
        got = {r.doc_id: r.text for r in remove_repeated_runs(docs, min_words).collect()}
        assert got == _expected(rows, min_words)


def test_second_halves_of_one_line_are_ranked_in_ranges(spark):
    rng = random.Random(4)
    pairs = sorted({(rank, rng.randrange(20 * RANGES)): rng.randint(1, 3) for rank in [0] * 3000 + [90_000] * 5}.items())
    counts = spark.createDataFrame([(a, b, n) for (a, b), n in pairs], "rank long, second long, n long")
    expected = {(a, b, n, a + sum(m for (c, d), m in pairs if c == a and d < b)) for (a, b), n in pairs if n > 1}
    found = _pair_ranks(counts, 20 * RANGES)
    assert {tuple(r) for r in found.collect()} == expected
    # No window holds all second halves of a line.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    orders = [x.split("windowspecdefinition(")[1] for x in plan.split("\n") if "windowspecdefinition(" in x and "second" in x.split("windowspecdefinition(")[1].split("ASC")[0]]
    assert orders and all("part#" in x.split("second#")[0] for x in orders)


def test_repeated_rows_and_empty_table(spark):
    text = "\n".join(f"line number {i} of this text" for i in range(20))
    docs = spark.createDataFrame([(1, text, 0)] * 2 + [(None, text, 0), (2, "other", 0)], "doc_id long, text string, key int")
    got = sorted((r.doc_id or 0, r.removed_lines, r.key) for r in remove_repeated_runs(docs).collect())
    assert got == [(0, 0, 0), (1, 20, 0), (1, 20, 0), (2, 0, 0)]
    assert remove_repeated_runs(docs.limit(0)).count() == 0
