"""The corpus operators against brute force on small rows. All texts here are made up for the tests."""

import hashlib
import os
import re
import subprocess
import sys
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from fraudscope.llm import bpe, exact_dedup, line_dedup, mixing, ngram_join, passage_dedup, ppm, quality_classifier, quality_rules, tables, transcripts
from pyspark.sql import functions as F

PASSAGE = "this passage of well over fifty bytes stands in several of the documents."
BASE = " ".join(f"word{k}" for k in range(60))
# doc_id, text, source: nulls, empty and repeated rows, ties, near copies, a shared passage, a long text.
ROWS = [
    (1, BASE, "a"), (2, BASE + " end", "a"), (3, BASE.replace(" ", "\n"), "b"), (4, None, "b"), (5, "", None),
    (6, f"first. {PASSAGE} one", "c"), (7, f"second. {PASSAGE} two", "c"), (7, f"second. {PASSAGE} two", "c"),
    (None, f"third {PASSAGE}", "a"), (8, "a b", "b"), (9, "A  b", "b"), (10, "x", None), (11, "ünï cödé 漢字 's  \t ", "a"),
    (12, " ".join(f"w{k % 977}" for k in range(20000)), "c"), (7, "other text under the same number", "c"),
]
SCHEMA = "doc_id long, text string, source string, digest string"


@pytest.fixture(scope="module")
def docs(spark):
    """The rows, with an extra column whose name some operators use themselves."""
    return spark.createDataFrame([(*row, "extra") for row in ROWS], SCHEMA).repartition(3)


def last(doc_id):
    return (doc_id is None, doc_id or 0)


def test_exact_duplicates(docs):
    found = exact_dedup.exact_duplicates(docs).collect()
    groups = defaultdict(list)
    for doc_id, text, _ in ROWS:
        groups[hashlib.sha256(re.sub(r"[ \t-\r]+", " ", text or "").encode()).hexdigest()].append(doc_id)
    assert len(found) == len(ROWS) and sum(row.kept for row in found) == len(groups)
    for row in found:
        ids = groups[row.text_sha256]
        assert (row.keep_id, row.group_size) == (min(ids, key=last), len(ids))
    stay = exact_dedup.drop_exact_duplicates(docs)
    assert stay.columns == docs.columns and stay.count() == len(groups)


def test_one_text_stays_where_copies_share_their_number(spark):
    """Texts that differ only in white space, under one doc_id; another text under that number is no copy."""
    rows = [(1, BASE), (1, BASE.replace(" ", "  ")), (1, BASE), (1, "quite another text"), (2, BASE)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for drop in (exact_dedup.drop_exact_duplicates, ngram_join.drop_near_duplicates):
        assert sorted((row.doc_id, row.text.split()[0]) for row in drop(table).collect()) == [(1, "quite"), (1, "word0")]


def test_index_keeps_the_historical_document(spark):
    history = spark.createDataFrame([(50, "a"), (51, "a"), (52, "b")], "doc_id long, text string")
    arrivals = spark.createDataFrame([(1, "b"), (3, "c"), (2, "c")], "doc_id long, text string")
    digests = [table.select("doc_id", exact_dedup.normalised_digest().alias("digest")) for table in (history, arrivals)]
    assert sorted((row.keep_id, row.copies) for row in exact_dedup.merge(*digests).collect()) == [(2, 2), (50, 2), (52, 2)]


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (1, 60)])
def test_similar_groups(docs, width, percent):
    sets = []
    for _, text, _ in ROWS:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
    root = list(range(len(ROWS)))
    for _ in ROWS:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    want = Counter()
    for k, (doc_id, _, _) in enumerate(ROWS):
        component = min((ROWS[j][0] for j in range(len(ROWS)) if root[j] == root[k]), key=last)
        want[doc_id, len(sets[k]), component] += 1
    found = ngram_join.similar_groups(docs, width, percent)
    assert Counter((row.doc_id, row.n_shingles, row.component_id) for row in found.collect()) == want


@pytest.mark.parametrize("block_sets", [4096, 16])
def test_failed_links_do_not_lose_others(spark, monkeypatch, block_sets):
    """Many near copies with edits of their own: links just under the threshold stand beside good ones."""
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", block_sets)
    rng = np.random.default_rng(5)
    texts = []
    for _ in range(120):
        words = [f"v{k}" for k in range(150)]
        for place in rng.choice(150, rng.integers(0, 5), replace=False):
            words[place] = f"e{rng.integers(10**6)}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[k:k + 3]) for k in range(148)} for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {row.doc_id: row.component_id for row in ngram_join.similar_groups(table, 3, 90).collect()} == dict(enumerate(root))


def test_long_lists_do_not_grow_with_their_blocks(spark, monkeypatch):
    """Near copies that all share most n-grams: each stands in a list a few times, however many blocks the list has."""
    words = [f"v{k}" for k in range(100)]
    texts = [" ".join([*words, f"own{k}"]) for k in range(300)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows, link = [], ngram_join._link_lists

    def counted(lists, *args, **kwargs):
        rows[-1] += lists.count()
        return link(lists, *args, **kwargs)

    monkeypatch.setattr(ngram_join, "_link_lists", counted)
    for block_sets in (4096, 10):
        monkeypatch.setattr(ngram_join, "BLOCK_SETS", block_sets)
        rows.append(0)
        assert {row.component_id for row in ngram_join.similar_groups(table, 3, 90).collect()} == {0}
    assert 0 < rows[1] <= 3 * rows[0]


def test_links_from_differences():
    """Sets given by their differences to a common one are joined as whole sets would be, whichever are known to belong together."""
    rng = np.random.default_rng(8)
    common = np.arange(200, dtype=np.uint64)
    sets = [np.union1d(rng.choice(common, rng.integers(185, 200), replace=False), rng.integers(1000, 10**6, rng.integers(0, 12)).astype(np.uint64)) for _ in range(60)]
    linked = [[100 * len(np.intersect1d(a, b)) >= 90 * len(np.union1d(a, b)) for b in sets] for a in sets]
    joined = np.array([100 * len(np.intersect1d(a, common)) >= 90 * len(np.union1d(a, common)) for a in sets])
    for known in (joined, np.zeros(len(sets), dtype=bool)):
        want, got = ({k: {k} | {j for j in range(len(sets)) if known[k] and known[j]} for k in range(len(sets))} for _ in range(2))
        links = ngram_join.exact_forest(np.array([len(s) for s in sets]), [np.setxor1d(s, common) for s in sets], known, 90)
        assert all(linked[a][b] for a, b in links) and len(links) < len(sets)
        for groups, pairs in ((want, [(a, b) for a in range(len(sets)) for b in range(a) if linked[a][b]]), (got, links)):
            for a, b in pairs:
                both = groups[a] | groups[b]
                for k in both:
                    groups[k] = both
        assert want == got


def test_links_grow_with_sets(spark, monkeypatch):
    """Near copies just under and over the threshold: there are fewer links to check than there are sets, however many lists they share."""
    rng, links = np.random.default_rng(3), []
    texts = []
    for _ in range(400):
        words = [f"v{k}" for k in range(200)]
        for place in rng.choice(200, rng.integers(2, 5), replace=False):
            words[place] = f"e{rng.integers(10**6)}"
        texts.append(" ".join(words))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    settle = ngram_join._settle

    def counted(differences, *args):
        links.append(differences.count())
        return settle(differences, *args)

    monkeypatch.setattr(ngram_join, "_settle", counted)
    assert ngram_join.similar_groups(table, 3, 90).count() == 400 and links[0] <= 400


def test_repeated_passages(docs):
    first, end = {}, 1 << 63
    for doc_id, text, _ in ROWS:
        data = (text or "").encode()
        for k in range(len(data) - 49):
            first[data[k:k + 50]] = min(first.get(data[k:k + 50], end), end if doc_id is None else doc_id)
    want = Counter()
    for doc_id, text, _ in ROWS:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if first[data[k:k + 50]] < (end if doc_id is None else doc_id):
                gone[k:k + 50] = b"\1" * 50
        spans = len(re.findall(b"\1+", bytes(gone)))
        want[doc_id, len(data), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest()] += 1
    assert Counter(tuple(row)[:5] for row in passage_dedup.remove_repeated(docs).collect()) == want


def test_mix_meets_its_targets(spark, docs):
    rows = [(k, "w " * (k % 50 + 1), "abc"[min(k % 6, 2)]) for k in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(table)
    found = mix.collect()
    assert sorted(found) == sorted(mixing.mix_sources(table).collect())
    taken, target, size = Counter(), {}, {}
    for row in found:
        assert row.taken <= 3 * row.size
        taken[row.source] += row.taken
        target[row.source], size[row.source] = row.target, row.source_size
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(target[s] <= 3 * size[s] + 1e-6 and abs(taken[s] - target[s]) <= 50 for s in target)
    assert mixing.apply_mix(table, mix).count() == sum(row.copies for row in found)
    assert mixing.mix_sources(docs).count() == len(ROWS)


@pytest.mark.parametrize("shared", [500_000, 5])
def test_tokens(docs, monkeypatch, shared):
    import tiktoken

    monkeypatch.setattr(bpe, "SHARED_WORDS", shared)
    tokens = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coder = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks={t: k for k, t in enumerate(tokens)}, special_tokens={})
    encoded = bpe.encode(docs, tokens)
    assert Counter((row.doc_id, *row.ids) for row in encoded.collect()) == Counter((i, *coder.encode_ordinary(t or "")) for i, t, _ in ROWS)
    assert Counter(map(tuple, bpe.decode(encoded, tokens).collect())) == Counter((i, t or "") for i, t, _ in ROWS)


def test_tokens_of_one_very_long_word(spark):
    """A made-up text without a break whose one word has more tokens than two bytes can count."""
    text = "acgt" * 17_000
    table = spark.createDataFrame([(1, text + " end"), (2, "end")], "doc_id long, text string")
    found = {row.doc_id: row for row in bpe.encode(table, [bytes([k]) for k in range(256)]).collect()}
    assert found[1].n_tokens == len(text) + 4 and bytes(found[1].ids) == (text + " end").encode() and bytes(found[2].ids) == b"end"


def test_texts_are_tokenised_where_they_stand(spark, monkeypatch):
    monkeypatch.setattr(bpe, "SHARED_WORDS", 5)
    monkeypatch.setattr(bpe, "SHARED_BYTES", 3)
    docs = spark.createDataFrame([(1, "a word and a longer word"), (2, None)], "doc_id long, text string")
    plan = bpe.encode(docs, [bytes([k]) for k in range(256)])._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


def test_next_byte_probabilities_add_up(docs):
    counts = ppm.keep(ppm.count_corpus(docs.where("doc_id != 11").select("text")))
    trie = ppm.build_trie(ppm.trie_entries(counts.where(F.col("kind") == ppm.BYTES)).toArrow()).ready()
    windows, _ = ppm.byte_windows(next(ppm.slices(pa.array(["word1 漢", "zz passage"]))))
    for window in windows.tolist():
        others = np.array([window >> 8 << 8 | k for k in range(256)], dtype=np.uint64)
        assert 0.99 < (10 ** trie.score(others)).sum() <= 1.000001


def test_scores_cover_all_rows(docs):
    found = ppm.score_texts(docs, F.coalesce(F.col("doc_id") == 2, F.lit(False))).collect()
    assert len(found) == len(ROWS) and all(row.score < 0 and row.n_known <= row.n_tokens for row in found)


def test_scores_do_not_depend_on_the_shared_part(docs, monkeypatch):
    """Contexts that are too rare to be sent to every task count as much as the others, also for texts outside the training."""
    held_out = F.coalesce(F.col("doc_id").isin(2, 7, 11), F.lit(False))
    want = sorted(row.score for row in ppm.score_texts(docs, held_out).collect())
    monkeypatch.setattr(ppm, "SHARED_ENTRIES", 300)
    monkeypatch.setattr(ppm, "SHARD_WINDOWS", 10_000)
    monkeypatch.setattr(ppm, "SHARD_UNSEEN", 50)
    assert sorted(row.score for row in ppm.score_texts(docs, held_out).collect()) == pytest.approx(want, rel=1e-9)


def test_windows_are_answered_once_for_a_block(spark):
    """However many texts ask for the same windows, a shard answers their block in one row."""
    windows = list(range(0, 4000, 7))
    scores = spark.createDataFrame([(key, -key / 8) for key in windows], "key long, score double")
    texts = [(row, row // 100, windows[row % 50:]) for row in range(200)]
    scored = ppm.keep(spark.createDataFrame([*texts, (200, 1, [])], "row long, block long, far array<long>").coalesce(1))
    answers = ppm._answers(scored, scores, 5).collect()
    assert len(answers) == 2 * 5 and sum(len(row["keys"]) for row in answers) == 2 * len(windows)
    assert {row.row: row.more for row in ppm._look_up(scored, scores).collect()} == {row: -sum(far) / 8 for row, _, far in texts}


def test_quality_rules(docs):
    clean = "\n".join(" ".join(f"word{k}n{j}" for k in range(12)) + "." for j in range(8))
    assert not quality_rules.line_fails(b"A plain sentence stands here.")
    assert all(map(quality_rules.line_fails, (b"Home | News | Contact.", b"no end mark", b"LOUD!! WORDS!!", b"We use a cookie here.")))
    table = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame([(99, clean), (98, clean.replace(".", ""))], "doc_id long, text string"))
    found = {row.doc_id: row for row in quality_rules.clean_lines(table).collect()}
    assert found[99].kept and found[99].cleaned == clean and not found[98].kept and found[98].n_lines_removed == 8
    assert found[4].n_words == 0 and found[4].base_failed


def test_features_do_not_depend_on_the_text_before():
    def found(*texts):
        return [(slots.tolist(), shares.tolist()) for slots, shares in quality_classifier.features(next(ppm.slices(pa.array(texts))))]

    assert found("one two", "", "three four three")[2] == found("three four three")[0]


def test_workers_give_memory_back_after_learning():
    """What a Python worker still holds counts against the tasks that follow."""
    code = """if True:
        import pyarrow as pa
        from fraudscope.llm.quality_classifier import Examples
        from fraudscope.llm.textbatch import slices

        def held():
            return int(open("/proc/self/statm").read().split()[1]) * 4096 >> 20

        before, examples = held(), Examples()
        for texts in slices(pa.array([" ".join(f"w{k * j % 9973}" for j in range(300)) for k in range(1, 8001)])):
            examples.add(texts)
        del examples, texts
        print(held() - before)
    """
    assert int(subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True).stdout) < 175


def test_classifier_tells_held_out_rows(spark):
    rows = [(k, " ".join(f"{'good' if k % 3 else 'bad!!'}{(k * j) % 17}" for j in range(40)), int(k % 3 > 0)) for k in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    found = quality_classifier.classify(table.drop("quality"), table.drop("text")).collect()
    held = [row for row in found if row.held_out]
    assert held and all(row.predicted == int(row.doc_id % 3 > 0) for row in held)
    empty = quality_classifier.classify(table.select("doc_id", "text"), table.drop("text").limit(0))
    assert {row.score for row in empty.collect()} == {0.5}


def test_boilerplate_lines(spark):
    rows = [(k, f"own {k}\n everywhere \nrare", f"s{k}" if k < 9 else "s0") for k in range(20)] + [(50, "rare", "s1"), (51, None, None)]
    rows = [(i, t and t.replace("rare", "rare" if k < 3 else f"other {k}"), s) for k, (i, t, s) in enumerate(rows)]
    found = {row.doc_id: row for row in line_dedup.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found[0].cleaned == "own 0\nrare" and found[12].n_removed == 1 and found[51].n_lines == 0


def test_boilerplate_steps_share_stored_line_hashes(spark, monkeypatch):
    """Texts are split into lines once to find what to remove. White space around a line doesn't count, blank lines stay."""
    splits = []

    def keep(df, label="step"):
        splits.append("split(" in df._jdf.queryExecution().optimizedPlan().toString())
        return tables.keep(df, label)

    monkeypatch.setattr(line_dedup, "keep", keep)
    rows = [(k, f"own {k}\n \u00a0\n\n\t\x0b everywhere{' ' * k}\x0c\r\n \t", f"s{k}") for k in range(9)]
    found = {row.doc_id: row for row in line_dedup.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert sum(splits) == 1
    assert (found[3].n_lines, found[3].n_removed, found[3].cleaned) == (3, 2, "own 3\n\n \t")


def test_transcripts():
    text = "User: hello there?\nAssistant: hi.\nmore\n\nSpeaker: and now?\nAI: done."
    assert transcripts.parse(text) == [("user", "hello there?"), ("assistant", "hi.\nmore"), ("user", "and now?"), ("assistant", "done.")]
    assert transcripts.parse(" \n") == []


@pytest.mark.parametrize("turns", [
    [("user", "how long?"), ("assistant", "Ten minutes.\nNote: let it rest for an hour."), ("user", "thanks"), ("assistant", "Sure.\nNote: cover it.")],
    [("user", "is this right?\nhost: localhost\nport: 80"), ("assistant", "Yes.")],
    [("user", "Which is the capital of France?\nA: Paris\nB: Rome"), ("assistant", "A: Paris")],
])
def test_words_before_a_colon_stay(turns):
    """Notes, settings and choices are no speakers. The turns are made up for the test."""
    text = "\n".join(f"{role.title()}: {own}" for role, own in turns)
    assert transcripts.parse(text) == turns


def test_names_that_come_back_are_speakers():
    # This talk is made up for the test.
    assert transcripts.parse("Mira: is it open?\nAssistant: Yes.\nMira: until when?\nAssistant: Six.") == [
        ("user", "is it open?"), ("assistant", "Yes."), ("user", "until when?"), ("assistant", "Six.")]
    assert transcripts.parse("Q: why?\nA: because.") == [("user", "why?"), ("assistant", "because.")]


def test_transcript_table(spark):
    """Null texts have no turns, repeated rows come back as often as they stand there, an empty table gives none."""
    table = spark.createDataFrame([(1, None), (2, "User: hi"), (2, "User: hi"), (None, "")], "conv_id long, text string")
    found = sorted(((row.conv_id or 0, row.turns, row.chat) for row in transcripts.format_transcripts(table).collect()), key=lambda row: row[0])
    assert found == [(0, [], ""), (1, [], ""), (2, ["hi"], "<|user|>\nhi"), (2, ["hi"], "<|user|>\nhi")]
    assert transcripts.format_transcripts(table.limit(0)).count() == 0


def test_empty_table(docs):
    none = docs.limit(0)
    for job in (exact_dedup.exact_duplicates, ngram_join.similar_groups, passage_dedup.remove_repeated, mixing.mix_sources,
                quality_rules.clean_lines, line_dedup.remove_boilerplate, lambda d: ppm.score_texts(d, F.lit(False)),
                lambda d: bpe.encode(d, [bytes([k]) for k in range(256)])):
        assert job(none).count() == 0
