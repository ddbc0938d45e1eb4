"""Each corpus operator against a plain Python version, on small made-up rows with odd ones among them."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickflow.llm import html_text, line_dedup, mixing, ngram_join, packing, quality, queries, secrets, sharding, span_dedup, vector_search

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n):
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n)]


def corpus():
    """Copies, near copies, a shared passage and line, repeated rows, nulls, and empty, short and long texts."""
    base, shared = prose(1, 200), prose(2, 40)
    texts = [" ".join(base), " ".join(base), " ".join([*base[:100], "new", *base[100:]]), " ".join(base[:60])]
    texts += [" ".join([*prose(k, 70), *shared, *prose(k + 50, 70)]) + "\nThe same closing line.\nend" for k in range(10, 16)]
    texts += ["", None, " \t\n", "one two", "one Two", " ".join(prose(9, 8000)), "a b c " * 40, "token=abcdef123 é" * 3]
    rows = [(k, t, "en" if k % 3 else None, f"s{k % 3}" if k % 5 else None, None) for k, t in enumerate(texts)]
    return [*rows, rows[4], (None, texts[0], "en", "s1", None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def key(value):
    return (1 << 63) - 1 if value is None else value


def words(text):
    return WORD.findall(text or "")


def test_shards_hold_every_record_once(docs, empty):
    rows = sharding.shuffled_shards(docs, 3).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r[0], r[1]) for r in corpus())
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    grown = {r.doc_id: r.shard for r in sharding.shuffled_shards(docs, 4).collect()}
    assert all(grown[r.doc_id] in (r.shard, 3) for r in rows)
    assert sharding.shuffled_shards(empty, 3).count() == 0


def test_mix_takes_each_source_near_its_target(docs, empty):
    rows = mixing.mix_sources(docs, seed=3).collect()
    assert sum(r.repeats for r in rows) == len(corpus())
    assert all(0 <= r.copies <= 2 for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        taken = sum(r.copies * r.size * r.repeats for r in own)
        assert abs(taken - own[0].target) <= max(r.size * r.repeats for r in own)
    assert mixing.mix_sources(empty).count() == 0


def test_repeated_words_and_verdicts(spark, docs, empty):
    labels = spark.createDataFrame([(k, k % 2) for k in range(18)], "doc_id long, quality int")
    rows = quality.judged(docs, labels).collect()
    texts = {(r[0]): r[1] for r in corpus()}
    for r in rows:
        w = words(texts[r.doc_id])
        seen = Counter(zip(w, w[1:], w[2:], strict=False))
        again = {j for k in range(len(w) - 2) if seen[tuple(w[k : k + 3])] > 1 for j in range(k, k + 3)}
        assert (r.n_words, r.n_repeat_words) == (len(w), len(again))
        assert not (r.base_failed and r.kept)
    assert quality.judged(empty, labels).count() == 0


def test_a_few_hundred_good_labels_suffice_for_a_cutoff(spark):
    clean, symbols = " ".join(prose(1, 60)), " ".join(f"{w} #" for w in prose(2, 60))
    rows = [(k, symbols if k % 4 == 0 else clean, lang) for lang, ids in (("de", range(400)), (None, range(400, 800)), ("fi", range(800, 840))) for k in ids]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k, _, _ in rows], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality.judged(table, labels).collect()}
    assert kept == {k: k % 4 > 0 or k >= 800 for k, _, _ in rows}
    mixed_up = spark.createDataFrame([(k, int(k % 8 > 0)) for k, _, _ in rows], "doc_id long, quality int")
    assert all(r.kept for r in quality.judged(table, mixed_up).collect())


def test_binomial_tail_is_exact(spark):
    from math import comb, log

    got = spark.range(1).select(quality.binomial_tail(F.lit(3), F.lit(200), 0.05)).first()[0]
    assert got == pytest.approx(log(sum(comb(200, k) * 0.05**k * 0.95 ** (200 - k) for k in range(4))))


def test_repeated_passages(docs, empty):
    first = {}
    for r in corpus():
        w = words(r[1])
        for k in range(len(w) - 12):
            first[tuple(w[k : k + 13])] = min(first.get(tuple(w[k : k + 13]), key(None)), key(r[0]))
    for r in span_dedup.repeated_spans(docs).collect():
        w = words(r.text)
        want = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < key(r.doc_id) for j in range(k, k + 13)}
        assert {j for s in r.spans for j in range(s.start, s.end)} == want
    assert span_dedup.repeated_spans(empty).count() == 0


def test_near_duplicates(docs, empty):
    sets = []
    for r in corpus():
        w = [x.lower() for x in words(r[1])]
        sets.append((r[0], {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()))
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a][1] & sets[b][1])
            if both and 100 * both >= 80 * len(sets[a][1] | sets[b][1]):
                group = [group[b] if g == group[a] else g for g in group]
    smallest = {g: min(key(sets[k][0]) for k in range(len(sets)) if group[k] == g) for g in group}
    want = Counter((i, len(s), smallest[g]) for (i, s), g in zip(sets, group, strict=True))
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs).collect()) == want
    assert ngram_join.near_duplicates(empty).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = [(k, [float(x) for x in rng.integers(-3, 4, 6)]) for k in range(700)]
    table = spark.createDataFrame([*vectors, (900, [1.0]), (None, [1.0])], "vec_id long, embedding array<double>")
    bad = spark.createDataFrame([(901, None), (902, [None, 1.0]), (903, [float("nan")])], "vec_id long, embedding array<double>")
    usable = vector_search.whole_vectors(table.union(bad), scale=1)
    got = vector_search.nearest(usable, usable.where("vec_id % 100 = 0"), k=5).collect()
    known = {**dict(vectors), 900: [1.0, 0, 0, 0, 0, 0]}
    want = []
    for q in [k for k in known if k % 100 == 0]:
        scores = sorted((-int(np.dot(known[q], v)), k) for k, v in known.items() if k != q)[:5]
        want += [(q, n + 1, k, -s) for n, (s, k) in enumerate(scores)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_packing_fills_sequences_without_gaps(docs, empty):
    ranks = packing.read_ranks()
    encoder = packing.byte_encoder(ranks)
    rows = packing.packed(packing.token_pieces(docs, ranks, capacity=64), capacity=64).collect()
    ids = {r[0]: np.array([*encoder.encode_ordinary(r[1] or ""), 2], "<u4") for r in corpus()}
    assert all(zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in rows)
    assert sum(r.length for r in rows) == sum(len(ids[r[0]]) for r in corpus())
    for number in {r.sequence_id for r in rows}:
        own = sorted((r.offset, r.length) for r in rows if r.sequence_id == number)
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 64
    assert packing.packed(packing.token_pieces(empty, ranks)).count() == 0


def test_line_dedup_over_several_batches(docs, empty):
    def line_key(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))

    first = {}
    for r in corpus():
        for line in (r[1] or "").split("\n"):
            first[line_key(line)] = min(first.get(line_key(line), key(None)), key(r[0]))
    want = Counter()
    for r in corpus():
        lines = (r[1] or "").split("\n")
        kept = [x for x in lines if len(line_key(x)) < 10 or first[line_key(x)] == key(r[0])]
        want[r[0], "\n".join(kept), len(lines) - len(kept)] += 1
    got = line_dedup.drop_repeated_lines(docs, batches=6).collect()
    assert Counter((r.doc_id, r.text or "", r.n_dropped) for r in got) == want
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_secrets_are_scanned_once_per_content(spark, docs, empty):
    ledger = secrets.BlobLedger(spark)
    found = {r.doc_id: [(s.start, s.end) for s in r.spans] for r in secrets.find_secrets(docs, ledger).collect()}
    text = corpus()[17][1]
    want = [m.span() for m in re.finditer(r"token=([A-Za-z0-9+/_.=-]+)", text)]
    assert found[17] == want and found[10] == []
    scanned = ledger.rows(1).count()
    secrets.find_secrets(docs, ledger)
    assert ledger.rows(1).count() == scanned == len({hashlib.sha256((r[1] or "").encode()).digest() for r in corpus()})
    assert secrets.find_secrets(empty).count() == 0


def test_secrets_are_counted_by_their_kind(spark, tmp_path):
    # credentials made up for this test
    key, digits = "AKIA" + "B7" * 9, "0123456789abcdef" * 2
    texts = [f"token = {digits}", f"{key} {key}", f"{digits} {digits} Password: 'abc.def' {key}", "secret=short", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_assign, r.n_access, r.n_hex) for r in queries.secret_spans(spark, str(tmp_path)).collect()}
    assert got == {0: (1, 0, 1), 1: (0, 2, 0), 2: (1, 1, 2), 3: (0, 0, 0), 4: (0, 0, 0)}


def test_article_text(spark):
    page = (
        "<html><head><title>t</title></head><body><nav><a>menu</a></nav><div class='{0}'><h1>A &amp; B</h1><p>one <b>two</b>\n"
        "three<br>four<p>five</div><div class='comments'><p>reader</p></div><form>f</form><footer>f</footer><script>'</p>'</script>"
    )
    rows = [(1, "http://a/1", page.format("story")), (2, "http://a/2", page.format("story")), (3, None, None), (4, "x", "plain")]
    rows.append((5, "http://b/", page.replace("div class='{0}'", "article").replace("five</div>", "five</article>")))
    got = {r.page_id: r.text for r in html_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = "A & B one two three four five"
    assert got == {1: text, 2: text, 3: "", 4: "plain", 5: text}


def texts_of(spark, pages):
    rows = [(k, "http://host/", page) for k, page in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    return [r.text for r in html_text.page_texts(table).orderBy("page_id").collect()]


def test_texts_that_all_pages_repeat_are_no_article(spark):
    terms, story = "".join(f"<p>{' '.join(prose(k, 60))}</p>" for k in range(3)), [" ".join(prose(k, 40)) for k in range(20, 26)]
    beside = "<body><div class='terms'>{0}</div><div class='story'><p>{1}</p><div class='hint'><p>Read on in the app</p></div></div>"
    assert texts_of(spark, [beside.format(terms, s) for s in story]) == story
    same_start = "x" * 100
    assert texts_of(spark, [f"<body><div class='story'><p>{same_start} {s}</p></div>" for s in story]) == [f"{same_start} {s}" for s in story]
    assert texts_of(spark, [f"<body><div><p>{story[0]}</p></div>"] * 3) == story[:1] * 3


def test_elements_around_an_article_are_kept(spark):
    story = " ".join(prose(30, 60))
    inner = f"<h1 class='page-header'>Title</h1><p>{story}</p>"
    around = ["<div class='layout has-sidebar'>{}</div>", "<article class='post has-comments'>{}</article>", "<form>{}</form>", "<div class='widget'><div>{}</div></div>"]
    for outer in around:
        page = f"<body><nav><a>menu</a></nav>{outer.format(inner)}<div class='comments'><p>{story} {story}</p></div>"
        assert html_text.main_text(page, None) == f"Title {story}", outer
    pages = [f"<body><form><nav>menu</nav><div class='story'><p>{s}</p></div></form>" for s in ("one two", "three four", "five six")]
    assert texts_of(spark, pages) == ["one two", "three four", "five six"]


def test_pipeline_stages_keep_the_columns(spark, docs, tmp_path):
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    clashing = ["copies", "n_lines", "record", "others", "text_hash", "kept_id", "first_id", "mix_id", "of_id", "line_gone", "size", "a.b"]
    wide = docs.select("*", *[F.concat(F.lit(c), F.col("doc_id")).alias(c) for c in clashing])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, wide, str(tmp_path))
        assert left.columns == wide.columns, name
        rows = left.collect()
        assert rows and all(r[c] == (None if r.doc_id is None else f"{c}{r.doc_id}") for r in rows for c in clashing), name


def test_one_document_of_each_group_stays(docs):
    left = [r.doc_id for r in ngram_join.one_of_each(docs).collect()]
    assert len(left) == len(set(left)) and 0 in left and not {1, 2, None} & set(left)


def test_near_copies_without_ids_leave_one(spark):
    base = prose(1, 200)
    copies = [" ".join([*base[:k], "new", *base[k:]]) for k in (50, 100, 150)]
    other = " ".join(prose(2, 100))
    rows = [*[(None, t) for t in [*copies, other, ""]], (7, other + " end"), (7, "one two")]
    left = [(r.doc_id, r.text) for r in ngram_join.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert len(left) == 4 and len({(None, t) for t in copies} & set(left)) == 1
    assert {(None, ""), (7, other + " end"), (7, "one two")} < set(left)
