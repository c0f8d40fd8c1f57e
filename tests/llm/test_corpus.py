"""Corpus operators against plain versions of what they compute, on small made-up tables."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from cabtrail.llm import boosted_trees, decontaminate, personal_data, quality_rules, shards, simhash, text_statistics, toxicity, weak_labels

DOCS = "doc_id long, text string, lang string, words string, fingerprint string, spans int"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, None, "clash", "clash", 1) for i, t in enumerate(texts)], DOCS)


def made_up_texts(n, seed=1, words=None):
    rng = random.Random(seed)
    words = words or ["".join(rng.choices("abdeéginorst", k=rng.randint(2, 8))) for _ in range(300)]
    return [" ".join(rng.choices(words, k=rng.randint(60, 120))) for _ in range(n)]


def test_hilbert_neighbours_touch(spark):
    cells = spark.range(512).select(*[(F.floor(F.col("id") / 8**i) % 8).alias(c) for i, c in enumerate("abc")])
    rows = cells.withColumn("at", shards.hilbert_index([F.col(c) for c in "abc"], 3)).orderBy("at").collect()
    assert [r["at"] for r in rows] == list(range(512))
    assert all(sum(abs(x[c] - y[c]) for c in "abc") == 1 for x, y in zip(rows, rows[1:]))


@pytest.mark.parametrize("n", [0, 5, 100])
def test_shards_are_even(spark, n):
    rows = [(i, None if i % 7 == 0 else f"s{i % 3}", 1, None) for i in range(n)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long, shard string").selectExpr("*", "1 part", "2 total", "3 before")
    found = shards.hilbert_shards(df, ["source", "size"], ["doc_id"], 8).collect()
    slots = {s: sorted(r.slot for r in found if r.shard == s) for s in range(8)}
    assert sorted(r.doc_id for r in found) == list(range(n))
    assert all(slots[s] == list(range(len(slots[s]))) for s in slots)
    assert all((r.part, r.total, r.before) == (1, 2, 3) for r in found)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def plain_overlap(text, items, window=10):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, ids = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        for at in range(max(1, len(item) - window + 1)) if item else []:
            part = item[at : at + window]
            for start in range(len(own) - len(part) + 1):
                if own[start : start + len(part)] == part:
                    hit |= set(range(start, start + len(part)))
                    ids |= {item_id} - {None}
    return len(own), len(hit), sorted(ids)


def test_overlap_equals_search_everywhere(spark):
    items = [(i, t[:200]) for i, t in enumerate(made_up_texts(6, 2))] + [(6, "Éa b"), (7, None), (8, " . "), (0, "only one"), (None, "no id here")]
    texts = made_up_texts(15, 3)
    texts += [f"{texts[0]} {items[0][1].upper()}! {items[1][1]}", items[2][1] * 3, "éa b Éa B", "x only One y", None, "", "no id here", "..."]
    docs = documents(spark, texts).union(documents(spark, texts).where("doc_id = 16"))
    found = decontaminate.benchmark_overlap(docs, spark.createDataFrame(items, "item_id long, text string"))
    rows = found.collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert (row.n_words, row.n_hit, sorted(i for i in row["items"] if i is not None)) == plain_overlap(texts[row.doc_id], items), row
    empty = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.benchmark_overlap(docs, empty).where("n_hit > 0").count() == 0


def test_words_are_runs_of_letters_digits_and_other_scripts(spark):
    texts = ["", " ", "...", "One", " one,two ", "«Été» ÉTÉ-12", "a\x00b\x7f", "[X]^_`y{z}", "\n\tZ\u00a0z \u4e2d\u6587 \U0001f600!", None]
    found = documents(spark, texts).select("doc_id", decontaminate.words(F.col("text")).alias("words")).collect()
    for row in found:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or "")
        assert row["words"] == re.findall("[a-z0-9\u0080-\U0010ffff]+", lower), row


def test_each_scan_cuts_documents_into_words_once(spark):
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    found = decontaminate.benchmark_overlap(documents(spark, ["some words here", None]), items)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    cuts = [line for line in plan.splitlines() if decontaminate.SEPARATORS in line]
    assert len(cuts) == 3 and not any("Filter" in line for line in cuts), plan


def plain_groups(texts):
    def mark(text):
        words = (text or "").encode().lower().split()
        runs = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks, root = [mark(t) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if (marks[a] ^ marks[b]).bit_count() <= 3:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return marks, root


def test_near_duplicates_equal_all_pairs(spark):
    rng, texts = random.Random(4), made_up_texts(12, 5)
    for text in texts[:6]:
        for _ in range(12):
            words = text.split()
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [texts[0], texts[0].upper(), None, "", "  ", "one", "one two"]
    marks, roots = plain_groups(texts)
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert [found[i].fingerprint % (1 << 64) for i in range(len(texts))] == marks
    assert [found[i].component_id for i in range(len(texts))] == roots
    assert simhash.near_duplicates(documents(spark, texts).limit(0)).count() == 0


def stored(df, folder):
    df.write.parquet(str(folder))
    return df.sparkSession.read.parquet(str(folder))


def test_one_document_of_each_group_stays_whatever_the_ids(spark, tmp_path):
    a, b, c, d, e = made_up_texts(5, 12)
    rows = [(7, a), (3, a), (3, a), (None, a), (None, b), (None, b), (3, c), (9, d), (5, d), (5, e), (None, None), (None, "")]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), tmp_path / "docs")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = [(r.doc_id, r.text or "") for r in kept.collect()]
    assert sorted(found, key=str) == sorted([(3, a), (None, b), (3, c), (5, d), (5, e), (None, "")], key=str)


def test_groups_keep_one_row_when_scans_are_cut_differently(spark, tmp_path, monkeypatch):
    texts = made_up_texts(40, 15)
    rows = [(i, text, f"r{i}") for i, text in enumerate([*texts, *texts[:10]])]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(8), tmp_path / "docs")
    found = simhash.near_duplicates

    def regrouped(*args, **kwargs):
        # Executors joined: from here on, files are packed into partitions in another way.
        groups = found(*args, **kwargs).checkpoint()
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
        return groups

    monkeypatch.setattr(simhash, "near_duplicates", regrouped)
    try:
        kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(tuple(r) for r in kept) == sorted(rows[:40])


def test_leaks_are_dropped_by_row_not_by_id(spark, tmp_path):
    clean, other, item = made_up_texts(3, 13)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, clean), (1, f"{clean} {item}"), (None, item), (None, other), (2, item), (3, None)]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), tmp_path / "docs")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {(1, clean), (None, other), (3, None)} and kept.count() == 3


def test_large_groups_are_divided_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LARGE_GROUP", 10)
    rng = random.Random(6)
    values = {sum(1 << b for b in rng.sample(range(20), rng.randint(0, 4))) for _ in range(150)}
    pairs = simhash.links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    roots = {r.node: r.root for r in simhash.components(pairs).collect()}
    group = {v: v for v in values}
    for a, b in itertools.combinations(values, 2):
        if (a ^ b).bit_count() <= 3 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {v: low if g == high else g for v, g in group.items()}
    assert {v: roots.get(v, v) for v in values} == group


def test_personal_data_equals_plain_patterns():
    rng = random.Random(3)
    parts = ["a", "b.", "@", "x@y.z", "1", "12", "255", "0.", "1.2.3.4", "4111111111111111", "4539 1488 0343 6467", " ", "-", "+1", "(", "é", "\n", "+49 30 1234567"]
    digits = lambda s: re.sub("[^0-9]", "", s)
    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and personal_data.luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        want = {(k, *m.span()) for k, (p, fits) in plain.items() for m in re.finditer(p, text) if fits(m[0])}
        assert {s[:3] for s in personal_data.find_spans(text) if s[0] in plain} == want, text


def test_long_runs_of_digits():
    # Made-up addresses; leading zeros don't count.
    zeros = "0" * 100_000
    assert [s[:3] for s in personal_data.find_spans(f"{zeros}1.2.3.4")] == [("ip", 0, 100_007)]
    assert personal_data.find_spans(f"1{zeros}.2.3.4") == []


def test_context_and_masking(spark):
    # Numbers made up for the test; the account number is the usual example of its format.
    assert [s[0] for s in personal_data.find_spans("IBAN DE89 3704 0044 0532 0130 00, ssn 123-45-6789")] == ["iban", "ssn"]
    assert personal_data.find_spans("part 123-45-6789") == []
    masked = personal_data.mask(documents(spark, ["to a@b.cd now", None, ""]))
    assert [r.text for r in masked.orderBy("doc_id").collect()] == ["to [EMAIL] now", None, ""]
    assert personal_data.personal_data(documents(spark, ["x"]).limit(0)).count() == 0


@pytest.mark.parametrize("behind", ["", ", BIC", " BIC COBADEFF", " EUR 500", " I", " 2024", " 2024 2025 2026 2027", " Bank", " GB82 WEST 1234 5698 7654 32"])
def test_account_numbers_end_before_what_follows(behind):
    # The usual examples of the format; QQ is no country, its number is made up for the test.
    for number in ("DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "NO93 8601 1117 947", "QQ76 1234 5678 9012"):
        found = [s[1:3] for s in personal_data.find_spans(f"to {number}{behind}") if s[0] == "iban"]
        assert found[0] == (3, 3 + len(number)) and len(found) == 1 + ("GB82" in behind), number


def test_repeated_words_equal_plain_windows():
    rng = random.Random(8)
    for _ in range(300):
        words = rng.choices([b"a", b"b", b"c", b"d"], k=rng.randint(0, 12))
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        inside = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
        assert text_statistics.repeated_words(words) == len(inside)


def test_trees_learn_and_stay_monotonic():
    rng = np.random.default_rng(2)
    x = rng.random((3000, 3))
    y = ((x[:, 0] > 0.4) & (x[:, 1] < 0.7) | (rng.random(3000) < 0.05)).astype(float)
    model = boosted_trees.fit_trees(x[:2000], y[:2000], [1, -1, 0])
    assert ((model.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.93
    for feature, sign in ((0, 1), (1, -1)):
        line = np.repeat(rng.random((20, 1, 3)), 50, axis=1)
        line[:, :, feature] = np.linspace(0, 1, 50)
        assert (np.diff(model.score(line.reshape(-1, 3)).reshape(20, 50), axis=1) * sign >= 0).all()


def junk(text, kind):
    return [text.upper() + "!! " * 30, " ".join(w + "#$%" for w in text.split()), "again and again " * 60][kind % 3]


@pytest.fixture(scope="module")
def graded(spark):
    texts = made_up_texts(400, 9)
    grades = [int(i % 5 != 0) for i in range(400)]
    texts = [t if good else junk(t, i // 5) for i, (t, good) in enumerate(zip(texts, grades))]
    return documents(spark, [*texts, None, "", "too short"]), grades


def test_quality_rules_on_held_out_documents(spark, graded):
    docs, grades = graded
    labels = spark.createDataFrame([(i, g) for i, g in enumerate(grades) if i % 2] + [(401, None)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality_rules.judge_quality(docs, labels).collect()}
    assert np.mean([found[i].kept == bool(g) for i, g in enumerate(grades) if not i % 2]) > 0.97
    assert all(found[i].base_failed and not found[i].kept for i in (400, 401, 402))
    assert quality_rules.judge_quality(docs, labels.limit(0)).where("kept").count() > 0


def test_weak_labels_find_junk_without_labels(spark, graded):
    docs, grades = graded
    found = {r.doc_id: r.score for r in weak_labels.weak_quality(docs).collect()}
    assert np.mean([(found[i] >= 0.5) == bool(g) for i, g in enumerate(grades)]) > 0.95
    assert found[400] == found[401] == 0
    assert weak_labels.weak_quality(docs.limit(0)).count() == 0


def test_shapes_cover_whole_words():
    start = "語" * 40
    assert len({weak_labels.shape_feature(start + rest) for rest in ("", "#", "#1", "#1#B")}) == 4
    assert weak_labels.shape("語" * 100_000 + "#éÀBcÀ12") == "a#Aa0"


@pytest.mark.parametrize("copies", [False, True])
def test_training_rows_are_bounded_whatever_the_ids(spark, monkeypatch, copies):
    sizes, train = [], weak_labels.train_scorer
    monkeypatch.setattr(weak_labels, "TRAIN_ROWS", 100)
    monkeypatch.setattr(weak_labels, "train_scorer", lambda x, likely: sizes.append(len(x)) or train(x, likely, steps=1))
    texts = ["the same"] * 101 if copies else made_up_texts(1000, 14)
    docs = documents(spark, texts).withColumn("doc_id", F.lit(None).cast("long"))
    assert weak_labels.weak_quality(docs).count() == len(texts)
    assert len(sizes) == 1 and 50 < sizes[0] <= 100


def test_toxicity_on_held_out_documents(spark):
    # Made-up insults stand in for toxic words.
    rng, insults = random.Random(10), ["grolnik", "vashpod", "zurkel", "mibbex"]
    texts, labels = made_up_texts(600, 11), []
    for i in range(600):
        labels.append((i, int(i % 4 == 0)))
        if i % 4 == 0:
            words = texts[i].split()
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(insults))
            texts[i] = " ".join(words)
    docs = documents(spark, [*texts, None, ""])
    table = spark.createDataFrame([*labels, (600, None)], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, table, F.col("doc_id") % 5 != 0).collect()}
    assert np.mean([(found[i] >= 0.5) == bool(t) for i, t in labels if i % 5 == 0]) > 0.95
    assert found[600] < 0.5 and found[601] < 0.5
    kept = toxicity.without_toxic(docs, table, F.col("doc_id") % 5 != 0)
    assert kept.columns == docs.columns and kept.count() == sum(s < 0.5 for s in found.values())
    assert toxicity.toxicity_scores(docs, table.limit(0)).where("score > 0").count() == 0
