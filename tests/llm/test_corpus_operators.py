"""Each operator against a brute-force version, an exact round trip or held-out accuracy, on small made-up rows."""

import collections
import random
import re
import zlib

import pytest

from clinlake.llm.decontamination import find_contamination
from clinlake.llm.languages import fit_language_model, identify_languages
from clinlake.llm.line_dedup import remove_repeated_lines
from clinlake.llm.near_duplicates import group_near_duplicates
from clinlake.llm.packing import pack_documents, plan_best_fit
from clinlake.llm.quality_rules import apply_quality_rules
from clinlake.llm.secrets import find_candidates, fit_secret_filter, scan_secrets
from clinlake.llm.token_counts import count_tokens
from clinlake.llm.tokenizer import default_path
from clinlake.llm.toxicity import fit_toxicity_model, score_toxicity
from clinlake.llm.url_filter import UrlRule, judge_urls
from corpus_pipeline import drop_benchmark_leaks

SCHEMA = "doc_id long, text string, lang string, kept string"  # ``kept`` clashes with a result's name
WORDS = "river stone garden winter music paper window silver market yellow bridge simple corner letter".split()


def make_text(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "s", ".", ","]) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    base = make_text(1, 120)
    near = base.replace("river", "rivers", 1)
    texts = [base, base, near, make_text(2, 80), "", None, "one", "ONE", "two  words\n\n", make_text(3, 4000),
             "x<|endoftext|>y it's Ünïcode 日本 12", make_text(2, 80) + " " + make_text(4, 60)]
    rows = [(i, t, None if i % 3 else "en", "?") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, base, None, None)], SCHEMA)


def test_packing_fills_sequences_without_gaps_and_keeps_all_tokens(spark, docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(default_path())
    packed = pack_documents(docs, capacity=256).collect()
    by_sequence = collections.defaultdict(list)
    for row in packed:
        by_sequence[row.sequence_id].append((row.offset, row.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    ids = tokenizer.encode(docs.where("doc_id = 9").first().text, add_special_tokens=False).ids + [0]
    pieces = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in packed if r.doc_id == 9)
    expected = [(k, s, len(ids[s:s + 256]), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids[s:s + 256])))
                for k, s in enumerate(range(0, len(ids), 256))]
    assert pieces == expected


def test_best_fit_plan_places_each_piece_once():
    histogram = {10: 1, 7: 5, 5: 4, 3: 9, 1: 2}
    plan, room = plan_best_fit(histogram, 10), collections.Counter()
    for length, _, planned, first, _, stack in plan:
        for i in range(planned):
            room[first + i // stack] += length
    assert sum(room.values()) == sum(k * n for k, n in histogram.items())
    assert max(room.values()) <= 10 and len(room) == 10


def test_contamination_matches_brute_force(spark, docs):
    item = " ".join(make_text(2, 80).split()[20:45])
    items = spark.createDataFrame([(1, item), (2, "ONE"), (3, None), (4, "nothing of the kind"), (5, item)],
                                  "item_id long, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = collections.defaultdict(set)
    for row in items.collect():
        words = split(row.text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i:i + 10])].add(str(row.item_id))
    expected = []
    for row in docs.collect():
        words, hit, found = split(row.text), set(), set()
        for window, ids in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= ids
        expected.append((str(row.doc_id), len(words), len(hit), sorted(found)))
    got = [(str(r.doc_id), r.n_words, r.n_hit, r.item_ids) for r in find_contamination(docs, items).collect()]
    assert sorted(got) == sorted(expected)


def test_documents_with_a_whole_short_benchmark_text_are_dropped(spark, scratch):
    items = spark.createDataFrame([(1, "seven brown foxes jump")], "item_id long, text string")
    items.write.parquet(f"{scratch}/short-items/benchmark.parquet")
    docs = spark.createDataFrame([(1, "Then seven brown foxes jump over."), (2, "Then seven foxes jump.")], "doc_id long, text string")
    assert [r.doc_id for r in drop_benchmark_leaks(spark, docs, f"{scratch}/short-items").collect()] == [2]


def test_quality_counts_match_plain_python(spark, docs):
    for text, row in zip([r.text or "" for r in docs.collect()], apply_quality_rules(docs).collect()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_languages_are_told_apart_and_texts_without_letters_rejected(spark):
    english = [("the weather is fine and they went to the house with the dog " * k, "en") for k in range(1, 30)]
    german = [("das Wetter ist schön und sie gingen mit dem Hund in das Haus " * k, "de") for k in range(1, 30)]
    model = fit_language_model(spark.createDataFrame([*english, *german, (None, "en"), ("x", None)], "text string, lang string"))
    asked = spark.createDataFrame([("the house is fine", 1), ("das Haus ist schön", 2), ("12 !!", 3), (None, 4), ("", 5)],
                                  "text string, score int")
    found = identify_languages(asked, model).collect()
    assert [r.lang_pred for r in found] == ["en", "de", "und", "und", "und"]
    assert [r.rejected for r in found][2:] == [True] * 3
    assert identify_languages(asked.limit(0), model).count() == 0


def test_rare_language_keeps_its_model_in_a_large_corpus(spark):
    english = spark.range(30_000).selectExpr("concat('the weather is fine in house ', id) AS text", "'en' AS lang")
    rare = spark.createDataFrame([("das Wetter ist schön und sie gingen in das Haus", "de")], "text string, lang string")
    model = fit_language_model(english.union(rare), max_texts=300)
    assert model.languages == ["de", "en"]
    assert model.identify(["das Haus ist schön"]).lang_pred[0] == "de"


def test_repeated_passage_stays_in_its_first_document(spark):
    passage = "First line of a long notice.\nSecond line of it.\nThird line closes the notice.\n"
    rows = [(1, "Own words one.\n" + passage), (2, passage + "Own words two."), (2, passage + "Own words two."), (3, None),
            (4, ""), (None, "Alone. " + passage)]
    got = collections.Counter((r.doc_id, r.text) for r in remove_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == collections.Counter([(1, rows[0][1]), (2, "Own words two."), (2, "Own words two."), (3, None), (4, ""),
                                       (None, "Alone. ")])


def test_long_passage_of_short_lines_goes_and_short_phrases_stay(spark):
    passage = "Go up, sit, eat, a jar of red jam, nap, run, hop, dig, a big old hen, try. "
    phrase = "Yes, no, yes. "
    digits = ", ".join("00010111001101000") + "."  # its triples recur, no long run of it does
    rows = [(1, "Some own words here. " + passage + phrase + "End of one."), (2, phrase + "And others there. " + passage + "Last."),
            (3, passage.replace(", ", ",\n")), (4, digits),
            (5, "ab, cd, ef, gh, ij, kl, mn, op, qr, st, uv, wx, "), (6, "wx, uv, st, qr, op, mn, kl, ij, gh, ef, cd, ab, ")]
    got = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: phrase + "And others there. Last.", 3: "", **dict(rows[3:])}


def test_near_duplicates_match_brute_force(spark, docs):
    sets = collections.defaultdict(set)
    for row in docs.where("doc_id is not null").collect():
        words = re.findall(r"[^ \t-\r]+", (row.text or "").lower())
        sets[row.doc_id] |= {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = min(group[i], group[j])
    found = group_near_duplicates(docs, run=4).collect()
    assert len(found) == docs.count()
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.component_id, row.n_shingles) == (group[row.doc_id], len(sets[row.doc_id]))
            assert row.kept == (row.doc_id == group[row.doc_id])


def test_near_duplicates_are_found_at_a_lower_threshold(spark):
    rows = []
    for k in range(20):  # each pair shares 154 of 246 runs of five words
        words = [f"w{k}x{i}" for i in range(204)]
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(words[:158] + [f"{w}y" for w in words[158:]]))]
    found = group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent=60).collect()
    assert all(r.component_id == r.doc_id // 2 * 2 for r in found)


def test_token_counts_match_the_library_and_come_from_the_cache(spark, docs, scratch):
    from tokenizers import Tokenizer
    tokenizer, cache = Tokenizer.from_file(default_path()), f"{scratch}/token-cache"
    expected = sorted((str(r.doc_id), len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect())
    for _ in range(2):
        assert sorted((str(r.doc_id), r.n_tokens) for r in count_tokens(docs, cache).collect()) == expected
        assert spark.read.parquet(cache).count() == docs.select("text").na.fill("").distinct().count()


def test_longest_site_rule_wins_and_patterns_judge_the_rest(spark):
    rules = tuple(UrlRule(v, t) for v, t in [("allow", "org/"), ("block", "a.org/x/" + "y" * 70), ("block", "a.org/x/")])
    urls = ["https://W.A.org/x/1?q", "http://a.org/x/" + "y" * 71, "http://b.org", "http://ba.org/x/", "no url", None,
            "http://c.net/b.org/x", "http://c.net/free-stuff"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = sorted(judge_urls(pages, rules, (UrlRule("block", "*/*free*"),)).collect())
    assert [r.rule and r.rule[:8] for r in found] == ["a.org/x/", "a.org/x/", None, "org/", None, None, None, None]
    assert [r.verdict for r in found] == ["block", "block", "allow", "allow", "allow", "allow", "allow", "block"]
    assert (found[0].host, found[0].path) == ("w.a.org", "/x/1")


def test_toxic_passages_are_found_in_unseen_texts(spark):
    # "grumpfel" and its endings are an insult made up for this test.
    insult = lambda k: " grumpfel" + "abcdefgh"[k % 8] + " "
    rows = [(make_text(k, 60) + (insult(k) + insult(k + 1) + make_text(k, 20)) * (k % 4 == 0), int(k % 4 == 0)) for k in range(240)]
    rows += [(None, 1), ("x", None), ("grumpfelx", 0)]
    texts = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(rows)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, toxic) for k, (_, toxic) in enumerate(rows)] + [(None, 1), (9999, 1)], "doc_id long, toxic int")
    model = fit_toxicity_model(texts, labels)
    asked = spark.createDataFrame([("music grumpfelx grumpfely paper",), (make_text(999, 50),), (None,), ("",)], "text string")
    scores = [r.toxicity for r in score_toxicity(asked, model).collect()]
    assert scores[0] >= 0.3 > max(scores[1:])


def test_forest_keeps_secrets_and_drops_addresses(spark):
    # All credentials here are random strings made up for this test.
    draw = random.Random(4)
    key = lambda: "".join(draw.choice("0123456789abcdef") for _ in range(32))
    secrets = [(f"token={key()}", "set the", "now", True) for _ in range(60)]
    harmless = [(f"http://www.example.org/page{k}/index.html", "see also", "there", False) for k in range(60)]
    model = fit_secret_filter(spark.createDataFrame([*secrets, *harmless], "word string, before string, after string, is_secret boolean"))
    rows = [(1, f"please set token={key()} today"), (2, "see http://www.example.org/page77/image.html there"), (3, None), (4, "")]
    found = scan_secrets(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert [(r.doc_id, r.is_secret) for r in sorted(found)] == [(1, True), (2, False)]


def test_short_words_behind_the_name_of_a_secret_are_judged(spark):
    # All credentials here are made up for this test.
    texts = ["set password=correcthorse now", "password: hunter22", "my password = hunter22", 'the "token" :hunter22', "see: hunter22",
             "a key: ", None]
    found = find_candidates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.word) for r in found) == [
        (0, "password=correcthorse"), (1, "hunter22"), (2, "hunter22"), (3, ":hunter22")]
