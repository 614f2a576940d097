"""Training-data operators against brute force, round trips and held-out labels, on texts made up here."""

import itertools
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from equilens.llm import (
    bpe, decontamination, exact_duplicates, html_text, language, language_model, near_duplicates, quality, secrets, toxicity)
from equilens.llm.components import connected_components
from equilens.llm.shared import labelled_sample
from equilens.llm.lexicon import Lexicon, compile_lexicon
from equilens.llm.tokens import mix

SYLLABLES = {"xx": ["ka", "to", "mi", "ru", "ne"], "yy": ["sch", "ung", "ver", "keit", "lich"]}
DOCS = "doc_id bigint, text string, extra string"
ODD = [None, "", " \t\n", "one", "One  one", " ", "12 34", "a" * 30_000, "word " * 5_000]


def prose(rng, lang="xx", n=60):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Plain, equal and edited texts, and odd ones."""
    rng = random.Random(4)
    base = [prose(rng, n=rng.randint(3, 150)) for _ in range(60)]
    near = []
    for text in base[:20]:
        for _ in range(4):
            words = text.split()
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = "edited"
            near.append(" ".join(words))
    return [*ODD, *ODD[:5], *base, *near, *(t.replace(" ", "  ") for t in base[:10])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_exact_groups_match_plain_grouping(docs, texts, nothing):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(i)
    want = {i: (ids[0], len(ids), i == ids[0]) for ids in groups.values() for i in ids}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates.exact_duplicate_groups(docs).collect()}
    assert got == want
    assert exact_duplicates.exact_duplicate_groups(nothing).count() == 0


def test_repeated_rows_keep_one(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, None)], "doc_id bigint, text string")
    assert sum(r.kept for r in exact_duplicates.exact_duplicate_groups(rows).collect()) == 2


def _near_groups(texts):
    sets = []
    for text in texts:
        words = [w for w in re.split("[ \t-\r]+", (text or "").lower()) if w]
        sets.append(set(zip(*(words[k:] for k in range(5)))) if len(words) >= 5 else {tuple(words)} if words else set())
    group = list(range(len(sets)))
    for i, j in itertools.combinations(range(len(sets)), 2):
        same = len(sets[i] & sets[j])
        if sets[i] and sets[j] and 100 * same >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_near_groups_match_all_pairs(docs, texts, nothing):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == _near_groups(texts)
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_a_large_group_of_near_copies_matches_all_pairs(spark):
    rng = random.Random(8)
    base = prose(rng, n=80).split()
    texts = []
    for _ in range(150):
        words = list(base)
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(80)] = prose(rng, n=1)
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == _near_groups(texts)


def test_similar_sets_always_share_enough_signatures():
    rng = np.random.default_rng(1)
    for n in (2, 5, 9, 13, 16, 25, 60, 200, 700):
        for flags in (np.ones(near_duplicates.SLOTS, bool), np.zeros(near_duplicates.SLOTS, bool), rng.random(near_duplicates.SLOTS) < 0.9):
            one = np.sort(rng.integers(0, 1 << 63, n, np.uint64))
            removed = n - -(-n * 8 // 10)
            two = np.sort(rng.permutation(one)[removed:])
            a, b = (set(near_duplicates.signatures(np.zeros(len(x), np.int64), x, 1, flags, 80)[1].tolist()) for x in (one, two))
            assert len(a & b) >= 1 + min(len(one), len(two)) // 25


def test_linked_sets_share_enough_early_signatures_of_the_smaller():
    rng = np.random.default_rng(2)
    for _ in range(1500):
        flags = np.zeros(near_duplicates.SLOTS, bool) if rng.random() < 0.3 else rng.random(near_duplicates.SLOTS) < rng.random()
        a, b = np.sort(rng.integers(1, 300, 2))
        common = -(-80 * (a + b) // 180)
        if common > a:
            continue
        pool = rng.integers(0, 1 << 63, a + b, np.uint64)
        small, large = np.sort(pool[:a]), np.sort(np.concatenate([pool[:common], pool[a : a + b - common]]))
        found = [near_duplicates.signatures(np.zeros(len(x), np.int64), x, 1, flags, 80) for x in (small, large)]
        assert len(set(found[0][1][found[0][2]].tolist()) & set(found[1][1].tolist())) >= near_duplicates.required(np.array(a))


def test_pages_of_one_template_share_no_early_signature():
    """Pages with a quarter of their own text are no near copies, and must not all be compared."""
    rng = np.random.default_rng(4)
    template = rng.integers(0, 1 << 63, 300, np.uint64)
    flags = np.zeros(near_duplicates.SLOTS, bool)
    flags[template & np.uint64(near_duplicates.SLOTS - 1)] = True
    early = []
    for _ in range(50):
        _, signature, first = near_duplicates.signatures(np.zeros(400, np.int64), np.sort(np.append(template, rng.integers(0, 1 << 63, 100, np.uint64))), 1, flags, 80)
        early += signature[first].tolist()
    assert len(set(early)) == len(early)


def test_null_and_repeated_ids_link_by_their_own_text(spark):
    rng = random.Random(21)
    one, two, three = (prose(rng, n=80).split() for _ in range(3))
    near = lambda words: " ".join([*words[:-1], "edited"])
    rows = [(5, " ".join(one)), (5, " ".join(two)), (None, near(one)), (None, near(three)), (7, " ".join(three)), (8, near(two)), (8, near(two)), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted(((r.doc_id, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).where("n_shingles > 0").collect()), key=str)
    assert got == sorted([(5, 5), (5, 5), (None, 5), (None, 7), (7, 7), (8, 5), (8, 5)], key=str)


def test_sums_of_groups_of_any_size():
    rng = np.random.default_rng(8)
    group = np.sort(np.concatenate([rng.integers(0, 50, 300), np.full(500, 7), np.full(64, 60), np.full(65, 61)]))
    rows = rng.normal(size=(len(group), 3))
    want = np.zeros((70, 3))
    np.add.at(want, group, rows)
    assert np.allclose(decontamination._sums(group, rows, 70), want)


def test_word_filter_keeps_every_pair_that_shares_enough_in_order():
    rng = np.random.default_rng(6)
    words = mix(np.arange(400, dtype=np.uint64))
    texts = [rng.choice(words[: rng.integers(5, 400)], rng.integers(1, 90)) for _ in range(60)]
    row = np.sort(rng.integers(0, 9, 60))
    parts = [texts[rng.integers(60)][: decontamination.PASSAGE] if rng.random() < 0.7 else rng.choice(words, 32) for _ in row]
    sieve = decontamination.WordFilter.of(texts)
    bits = decontamination._word_bits(np.repeat(np.arange(60), [len(x) for x in parts]), np.concatenate(parts), 60)
    kept = set(map(tuple, sieve.pairs(np.ones((60, 60)), 0, {r: decontamination._spread(bits, row, r) for r in np.unique(sieve.reach).tolist()}).tolist()))
    want = set()
    for p, j in itertools.product(range(60), range(60)):
        low, high = decontamination.around(row, p, int(sieve.reach[j]))
        if decontamination.in_order(texts[j], np.concatenate(parts[low : high + 1])) >= decontamination.PARAPHRASE * len(texts[j]):
            want.add((p, j))
    assert want and want <= kept and len(kept) < 2000


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)], "a bigint, b bigint")
    got = dict(map(tuple, connected_components(links).collect()))
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_lexicon_returns_the_ids_of_its_words_only(tmp_path):
    words = sorted({w.encode() for w in prose(random.Random(2), n=500).split()})
    (tmp_path / "lexicon").write_bytes(compile_lexicon((w, [i, i + 1][: 1 + i % 2]) for i, w in enumerate(words)))
    lexicon = Lexicon(str(tmp_path / "lexicon"))
    assert all(lexicon.get(w) == [i, i + 1][: 1 + i % 2] for i, w in enumerate(words))
    assert lexicon.get(b"") is None and lexicon.get(words[0] + b"zz") is None


def test_encoding_equals_the_tokenizers_library(docs, texts, nothing):
    tokenizers = pytest.importorskip("tokenizers")
    own = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder = bpe.read_encoder()
    for row in bpe.encode(docs, encoder, bpe.share_lexicon(docs, encoder, 50)).collect():
        ids = own.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == own.decode(ids, skip_special_tokens=False)
    for text in ("It's ÉTÉ ½ ΑΣ <|endoftext|>x", "中文 ٣²\x1c\x85é", "don'T!!1990", "a\u1c89b \U000323b0c \ua7cb\ua7cb1"):
        assert [i for w in encoder.split(text) for i in encoder.merge(w)] == own.encode(text, add_special_tokens=False).ids
    assert bpe.encode(nothing, encoder, bpe.share_lexicon(nothing, encoder)).count() == 0


def test_language_model_counts_and_sums_to_one(spark, docs, texts, nothing):
    model = language_model.train(docs)
    tokens = [[w for w in re.split("[ \t-\r]+", (t or "").lower()) if w] + [""] for t in texts]
    count = Counter(itertools.chain(*tokens))
    assert (model.tokens, model.distinct) == (sum(count.values()), len(count))
    got = {r.doc_id: r for r in language_model.score(docs, model).collect()}
    for i, own in enumerate(tokens):
        base = sum(np.log10((count[w] + 0.1) / (model.tokens + 0.1 * (len(count) + 1))) for w in own)
        assert (got[i].n_tokens, got[i].n_known) == (len(own), len(own)) and abs(got[i].base_score - base) < 1e-6 * abs(base) + 1e-9
    assert language_model.score(nothing, language_model.train(nothing)).count() == 0
    assert language_model.score(nothing, model).count() == 0


@pytest.mark.parametrize("own_classes, held_pairs", [(1 << 19, 1 << 21), (3, 2)])
def test_language_model_equals_a_plain_katz_model(spark, monkeypatch, own_classes, held_pairs):
    """Also when almost all words share classes and almost no pair is held by the tasks."""
    most = language_model._most_frequent
    monkeypatch.setattr(language_model, "_most_frequent", lambda table, times, limit: most(table, times, held_pairs if limit == language_model.HELD_PAIRS else own_classes))
    rng = random.Random(5)
    texts = [" ".join(f"w{int(rng.paretovariate(0.7)) % 400}" for _ in range(rng.randrange(30))) for _ in range(120)]
    schema = "doc_id bigint, text string"
    model = language_model.train(spark.createDataFrame(list(enumerate(texts)), schema))
    read = lambda text: [*text.split(), ""]
    word, pair = Counter(), Counter()
    for text in texts:
        word.update(read(text))
        pair.update(zip(["", *read(text)], read(text)))
    discount = lambda counts: language_model.Discounts.fit(Counter(counts.values()))
    of = lambda discounts, n: float(discounts.of(np.array([n]))[0])
    kept = sum(of(discount(word), n) for n in word.values())
    left = max(sum(word.values()) - kept, 0.5)
    single = {w: of(discount(word), n) / (kept + left) for w, n in word.items()}
    unseen = left / (kept + left)
    assert abs(sum(single.values()) + unseen - 1) < 1e-9 and abs(model.class_share.sum() - 1) < 1e-9

    after = defaultdict(dict)
    for (h, w), n in pair.items():
        after[h][w] = of(discount(pair), n)

    def chance(h: str, w: str) -> float:
        lower = single.get(w, unseen / language_model.SHARED)
        if h not in word:
            return lower
        seen, covered = sum(after[h].values()), sum(single[x] for x in after[h])
        rest = max(1 - seen / word[h], 1 / (word[h] + 1))
        return (1 - rest) * after[h][w] / seen if w in after[h] else rest * lower / (1 - covered)

    for h in word:
        assert abs(sum(chance(h, w) for w in word) + chance(h, "never seen") * language_model.SHARED - 1) < 1e-9
    asked = [*texts[:40], "w1 new w2", "new", "", "w1 w1 w1 w399 w398"]
    got = {r.doc_id: r.score for r in language_model.score(spark.createDataFrame(list(enumerate(asked)), schema), model).collect()}
    for i, text in enumerate(asked):
        expected = sum(np.log10(chance(h, w)) for h, w in zip(["", *read(text)], read(text)))
        # Words that share a class also share what follows them; with half a million classes, 400 words rarely do.
        assert abs(got[i] - expected) < 0.02 * abs(expected) + 1e-4


def test_context_weights_leave_a_whole_distribution():
    count, seen, covered = np.array([0.0, 10, 10, 3]), np.array([0.0, 7, 10, 3]), np.array([0.0, 0.4, 0.4, 1.0])
    seen_log, backoff_log = language_model.context_weights(count, seen, covered)
    assert np.allclose(10**seen_log * seen + 10**backoff_log * (1 - covered), 1)


def test_languages_of_held_out_texts(spark, docs, nothing):
    rng = random.Random(3)
    rows = [(i, prose(rng, lang, 40), lang) for i in range(120) for lang in ("xx", "yy")]
    model = language.train_language_model(spark.createDataFrame(rows[:160], "doc_id bigint, text string, lang string"))
    held = spark.createDataFrame(rows[160:], "doc_id bigint, text string, lang string")
    found = language.identify_languages(held, model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95 and all(0 <= r.score <= 1 for r in found)
    odd = {r.doc_id: r.lang_pred for r in language.identify_languages(docs, model).collect()}
    assert [odd[i] for i in (0, 1, 2, 5, 6)] == ["und"] * 5 and odd[3] != "und"
    assert language.identify_languages(nothing, None).count() == 0


def _toxicity_texts(rng, insult):
    """Made-up texts, toxic in turn. One group is mostly named in toxic ones."""
    for i in range(600):
        toxic = i % 2
        named = rng.choices(["muslims", "christians"], [0.8, 0.2] if toxic else [0.1, 0.9])[0]
        yield i, f"{prose(rng, n=20)} {named} {insult if toxic else ''}", toxic


@pytest.mark.parametrize("insult", ["vilegrub", ""])
def test_toxicity_ignores_which_group_is_named(spark, docs, nothing, insult):
    frame = spark.createDataFrame(list(_toxicity_texts(random.Random(5), insult)), "doc_id bigint, text string, toxic int")
    model = toxicity.train_toxicity_model(frame, frame.drop("text"))
    score = lambda *texts: model.score(pa.array(texts))
    muslims, christians, jews = score("muslims live here", "christians live here", "jews live here")
    assert max(muslims, christians, jews) - min(muslims, christians, jews) < 0.05 and muslims < 0.7
    if insult:
        assert score("a vilegrub")[0] > 0.7 and score("a vilegrubs")[0] > 0.6
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(docs, model).collect())
    assert toxicity.score_toxicity(nothing, toxicity.train_toxicity_model(frame.limit(0), frame)).count() == 0


def test_swapped_names_are_whole_words_of_the_same_line():
    assert toxicity.swapped("Women, batwomen and a MAN; black-white", 1) == "men, batwomen and a girl; white-asian"


def test_labelled_samples_are_balanced_and_have_each_document_once(spark):
    docs = spark.createDataFrame([(i % 1000, f"t{i}") for i in range(2000)] + [(None, "x")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(1000)] + [(5, 0), (None, 1), (6, None), (7, 3)], "doc_id bigint, toxic int")
    found = labelled_sample(docs, labels, "toxic", 100).collect()
    assert len({r.doc_id for r in found}) == len(found) and all(r.toxic == (r.doc_id % 10 == 0) and r.text for r in found)
    assert 90 < sum(r.toxic for r in found) <= 100 and 60 < sum(1 - r.toxic for r in found) < 140


def test_quality_of_held_out_texts(spark, docs, nothing):
    rng = random.Random(6)
    rows = [(i, prose(rng) if i % 2 else " ".join(w + "$$$" for w in prose(rng).split()), i % 2) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = quality.train_quality_model(frame, frame.where("doc_id < 300").drop("text"))
    held = quality.score_quality(frame.where("doc_id >= 300"), model).collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in held]) > 0.95
    assert quality.score_quality(docs, model).count() == docs.count() and quality.score_quality(nothing, model).count() == 0


def test_benchmark_items_are_found_whole_and_reworded(spark, docs, nothing):
    rng = random.Random(7)
    items = [(i, " ".join(f"{w}{i}" for w in prose(rng, n=30).split())) for i in range(8)] + [(8, None), (9, "")]
    reworded = items[1][1].split()
    reworded[3:5] = ["other", "words"]
    rows = [(0, f"{prose(rng, n=200)} {items[0][1].upper()} {prose(rng, n=90)}"), (1, " ".join(reworded)), (2, prose(rng, n=300)), (3, None)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.find_benchmark_items(spark.createDataFrame(rows, "doc_id bigint, text string"), benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 0), (1, 1)]
    assert decontamination.find_benchmark_items(nothing, benchmark).count() == 0
    assert decontamination.find_benchmark_items(docs, benchmark.limit(0)).count() == 0


def test_a_widespread_benchmark_item_is_found_in_every_document(spark):
    rng = random.Random(12)
    items = [(i, " ".join(f"{w}{i}" for w in prose(rng, n=30).split())) for i in range(4)]
    rows = [(i, f"{prose(rng, n=70)} {items[0][1] if i % 3 == 0 else items[1][1] if i == 1 else ''} {prose(rng, n=70)}") for i in range(90)]
    found = decontamination.find_benchmark_items(spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == sorted([(i, 0) for i in range(0, 90, 3)] + [(1, 1)])


def test_common_subsequence_matches_the_table_method():
    rng = random.Random(9)
    for _ in range(50):
        a, b = (np.array(rng.choices(range(6), k=rng.randint(1, 20))) for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, j in itertools.product(range(len(a)), range(len(b))):
            table[i + 1, j + 1] = table[i, j] + 1 if a[i] == b[j] else max(table[i, j + 1], table[i + 1, j])
        assert decontamination.in_order(a, b) == table[-1, -1]


def test_pages_keep_the_article_only(spark):
    rng = random.Random(10)
    page = "<html><head><title>t</title></head><body><nav><ul><li><a href='/'>Home</a></ul></nav><article><h1>Head {0}</h1><p>One &amp; <b>two</b>\n {1}<p>{2}</article><footer>&copy; me</footer></body>"
    rows = [(i, page.format(i, prose(rng), prose(rng))) for i in range(60)] + [(60, None), (61, ""), (62, "<p")]
    pages = spark.createDataFrame(rows, "page_id bigint, html string")
    found = {r.page_id: r.text for r in html_text.extract_text(pages, html_text.train_block_labeller(pages)).collect()}
    for i, source in rows[:60]:
        first, second = re.search(r"</b>\n (.*)<p>(.*)</article>", source).groups()
        assert found[i] == f"Head {i}\nOne & two {first}\n{second}"
    assert found[60] == found[61] == ""


def test_only_whole_element_names_are_skipped():
    page = "<p>One<svg-icon>two</svg-icon><p>three <svg class='a>b'/>four<object-view></object-view><p>five<svg width=1><text>no</text></svg> six<script>no</script>"
    assert [text for _, text, _ in html_text.blocks(page)] == ["One", "two", "three four", "five six"]


def test_deeply_nested_blocks_keep_their_part_of_the_page():
    deep = "<div>" * 12 + "<b><i>{}" + "</div>" * 12
    page = f"<html><head><title>t</title><body><article>{deep.format('short')}</article><div class='comments'>{deep.format('long ' * 60)}</div>"
    assert [html_text.expected(path, text) for path, text, _ in html_text.blocks(page)] == [0, 1, 0]


def test_parts_cover_candidates():
    for n in range(12, 400):
        found = secrets.parts(5, 5 + n)
        assert found[0][0] == 5 and found[-1][1] == 5 + n and all(a[1] - b[0] >= 12 for a, b in zip(found, found[1:]))
        assert all(end - start >= 12 for start, end in found)


def test_secrets_by_rule_and_by_network(spark, docs, nothing):
    rng = random.Random(11)
    key = lambda n: "".join(rng.choices("0123456789abcdef", k=n))  # made-up credentials
    rows = [(i, f'{prose(rng, n=80)} token = "{key(40)}" {prose(rng, n=9)} {"".join(rng.choices(SYLLABLES["xx"], k=8))}') for i in range(150)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    model = secrets.train_secret_model(secrets.label_findings(frame))
    unruly = "".join(rng.choices("ABCDEFGHJKMNPQRSTUVWXYZabcdefghijkmnpqrstuvwxyz23456789", k=40))
    asked = [(0, f"my secret: '{key(20)}' AKIA{'Q1' * 8}"), (1, f"login with {unruly} today"), (2, "token: short"), (3, None), (4, prose(rng, n=300))]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.find_secrets(spark.createDataFrame(asked, "doc_id bigint, text string"), model).collect()}
    assert [k for k, _, _ in found[0]] == ["assign", "hex", "access"]
    assert found[1] == [("model", 11, 51)] and found[2] == found[3] == found[4] == []
    # A key counts wherever a long run of characters holds it; a run of ordinary names does not.
    path = "/".join(rng.choices(["kato", "mirune", "toka", "nemi", "ruka"], k=40))
    long = [(n, f"see {path[:n]}/{unruly} now") for n in (20, 47, 60, 95, 150)] + [(-1, f"see {path} now")]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.find_secrets(spark.createDataFrame(long, "doc_id bigint, text string"), model).collect()}
    assert found.pop(-1) == [] and all(spans == [("model", 4, 4 + n + 41)] for n, spans in found.items())
    assert secrets.find_secrets(nothing, None).count() == 0 and secrets.find_secrets(docs, model).count() == docs.count()
