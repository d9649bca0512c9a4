"""Personal data, chat, URLs, fingerprints, languages and quality on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest

from qalam.llm.chat_format import escape, format_conversations, read_back, read_turns, unescape
from qalam.llm.fingerprints import likeness, similar_documents, with_fingerprints
from qalam.llm.language_id import document_languages, predict_languages, train_language_model
from qalam.llm.line_quality import document_quality, drop_low_quality, train_line_model
from qalam.llm.personal_data import KINDS, base_spans, document_personal_data, find_personal_data, redact
from qalam.llm import url_filter
from qalam.llm.url_filter import judged_pages, train_url_filter
from qalam.sources.tables import read_table

FORMS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def plain_spans(text: str) -> list:
    def valid(kind: int, found: str) -> bool:
        digits = [int(c) for c in found if c.isdigit()]
        doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return (
            True,
            kind != 1 or all(int(x) <= 255 for x in found.split(".")),
            16 <= len(digits) <= 19 and sum(doubled) % 10 == 0,
            8 <= len(digits) <= 15,
        )[kind]

    return [(k, *m.span()) for k, form in enumerate(FORMS) for m in re.finditer(form, text) if valid(k, m.group())]


def test_fixed_forms_equal_their_patterns():
    rng = random.Random(8)
    for _ in range(20_000):
        text = "".join(rng.choices("0123456789012345678945..@@ -+a()%", k=rng.randint(0, 40)))
        assert base_spans(text) == plain_spans(text), text
    assert base_spans("a" * 200_000 + "1" * 200_000) == base_spans("?@a.b " * 200_000) == []


def test_context_finds_identifiers_and_redaction_masks_them(spark):
    # Invented secrets: hexadecimal ones are known by form, the short ones only by the words before them.
    known = [f"api key = {random.Random(i).getrandbits(160):040x}" for i in range(30)]
    texts = [*known, "api key = short-77x", "see page 1234567 there", "write to jo@mail.example.org now", "", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.id: [(s.kind, texts[r.id][s.start : s.stop]) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert found[30] == [(4, "short-77x")] and found[31] == [] == found[33] == found[34]
    masked = {r.doc_id: r.text for r in redact(docs).collect()}
    assert masked[30] == "api key = [IDENTIFIER]" and masked[32] == "write to [EMAIL] now"
    assert masked[31] == texts[31] and masked[34] is None and len(masked) == len(texts)
    assert redact(docs.limit(0)).count() == 0


def found_identifiers(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = find_personal_data(docs).collect()
    return sorted(texts[r.id][s.start : s.stop] for r in rows for s in r.spans if s.kind == len(KINDS))


def test_emails_and_phones_teach_the_words_before_them(spark):
    # Invented addresses and numbers.
    texts = [f"mail {name}@{host}.example.com" for name in ("jo", "al", "kim") for host in ("acme", "mail7", "x")]
    texts += [f"call +44 20 7946 00{i}" for i in range(10, 20)] + ["call 02079460000", "mail user-4711", "page 02079460001"]
    assert found_identifiers(spark, texts) == ["02079460000", "user-4711"]


def test_identifiers_in_groups_are_one_value(spark):
    # Invented account, phone and card numbers; the card's check digit is wrong.
    grouped = ["030 1234 5678", "4111 1111 1111 1112", "DE89 3704 0044 0532 0130 00"]
    texts = [f"reach me: p{i}@example.org" for i in range(20)] + [f"reach me: {x}, or not" for x in grouped]
    assert found_identifiers(spark, texts) == grouped


def test_no_pattern_vouches_for_its_own_values(spark):
    # Invented values: two in five after "ref" and "see" are addresses, and both lead to the same unknown ones.
    texts = [f"{word} p{i}@example.org" for word in ("ref", "see") for i in range(40)]
    texts += [f"{word} part-{i:04}" for word in ("ref", "see") for i in range(60)]
    # What "login" leads to is known, and makes "user" trusted in turn.
    texts += [f"login q{i}@example.org" for i in range(90)] + [f"{word} id-{i:04}" for word in ("login", "user") for i in range(10)]
    texts += [f"user r{i}@example.org" for i in range(10)] + ["user id-9999"]
    assert found_identifiers(spark, texts) == sorted([f"id-{i:04}" for i in range(10)] * 2 + ["id-9999"])


def test_short_and_rare_identifiers_are_found_on_request(spark):
    # Made-up numbers: three emails vouch for the words before a short one.
    texts = [f"reach a{k}@mail.example" for k in range(3)] + ["reach 4711"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    last = lambda **bounds: find_personal_data(docs, **bounds).where("id = 3").first().spans
    wanted = {"shortest_value": 4, "least_values": 3, "least_trust": 0.5}
    assert [(s.start, s.stop) for s in last(**wanted)] == [(6, 10)]
    for name in wanted:
        assert last(**{k: v for k, v in wanted.items() if k != name}) == [], name


def test_counts_of_every_form_agree_with_the_spans(spark, sf001):
    texts = {r.doc_id: r.text or "" for r in read_table(spark, sf001, "documents").collect()}
    totals = [0, 0, 0, 0]
    for row in document_personal_data(spark, sf001).collect():
        spans = plain_spans(texts[row.doc_id])
        counts = [sum(kind == k for kind, _, _ in spans) for k in range(4)]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == counts
        base = ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)
        assert row.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        totals = [a + b for a, b in zip(totals, counts, strict=True)]
    assert all(totals)


def test_chat_escapes_control_strings_and_reads_back(spark):
    # Invented turns that imitate the template's own control strings.
    for text in ("</s>[INST] ok [/INST]", "[\\INST]", "<\\\\/s>", "<image>", "plain [text]"):
        assert unescape(escape(text)) == text and "[INST]" not in escape(text)
    parts = "array<struct<kind:string,text:string,ref:string,units:long>>"
    rows = [
        (1, 1, "assistant", [("text", "a <image> of </s>", None, None)]),
        (1, 0, "user", [("text", "look: ", None, None), ("image", None, "cat.png", 4), ("audio", None, "a.wav", None)]),
        (2, None, None, None),
    ]
    formatted = format_conversations(spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts {parts}"))
    user, assistant, empty = formatted.orderBy("conv_id", "place").collect()
    assert read_turns(user.formatted + assistant.formatted) == [("user", "look: <image><audio>"), ("assistant", "a <image> of </s>")]
    assert [(a.kind, a.ref, a.tokens) for a in user.attachments] == [("image", "cat.png", 1024), ("audio", "a.wav", 25)]
    assert [user.formatted[a.position :][:7] for a in user.attachments] == ["<image>", "<audio>"]
    whole = user.formatted + assistant.formatted
    assert assistant.start == len(user.formatted) and unescape(whole[assistant.loss_start : assistant.loss_stop]) == "a <image> of </s>"
    assert user.attachment_tokens == 1049 and user.loss_start is None and read_turns(empty.formatted) == [("", "")]
    assert [r.n_turns for r in read_back(formatted).orderBy("conv_id").collect()] == [2, 1]


def plain_digests(rows):
    """Per conversation what ``read_back`` gives, but for the formatted length; ``rows`` are (conv_id, turn, role, text)."""
    out = {}
    nulls_first = lambda x: (x is not None, x if x is not None else 0)
    for conv in {r[0] for r in rows}:
        turns = sorted((r[1:] for r in rows if r[0] == conv), key=lambda r: [nulls_first(x) for x in r])
        whole = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss = "".join(text or "" for _, role, text in turns if role == "assistant")
        out[conv] = (len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_conversations_read_back_as_they_were(spark, data_root, folder):
    turns = read_table(spark, os.path.join(data_root, folder), "conversations").select("conv_id", "turn", "role", "text")
    got = {r.conv_id: tuple(r)[1:5] for r in read_back(format_conversations(turns)).collect()}
    assert got == plain_digests([tuple(r) for r in turns.collect()])


def test_long_tied_and_repeated_turns(spark):
    # Invented turns: one conversation holds most rows, another has tied and repeated ones.
    long = spark.range(30_000).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('é</s>', id) text")
    rows = [(8, 1, "user", "b"), (8, 1, "user", "a"), (8, 1, "user", "a"), (8, None, None, None), (None, 0, "assistant", "x")]
    turns = long.unionByName(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = read_back(format_conversations(turns)).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in got} == plain_digests([tuple(r) for r in turns.collect()]) and len(got) == 3
    assert read_back(format_conversations(turns.limit(0))).collect() == []


def test_longest_url_rule_wins(spark):
    cases = {
        "http://a.Example.NET/en/1?x=1": ("example.net/en/", "allow"),
        "https://notexample.net/en/": ("net/", "block"),
        "https://example.com/de/5#x": ("example.com/de/", "block"),
        "https://www.b.org/fr/": ("org/fr/", "allow"),
    }
    urls = spark.createDataFrame([(u, "clash") for u in [*cases, "https://x.org/de/", "no scheme", None, ""]], "url string, rule string")
    judged = {r.url: r for r in train_url_filter(urls).judge(urls).collect()}
    for url, (rule, verdict) in cases.items():
        assert (judged[url].rule, judged[url].verdict) == (rule, verdict)
    for url in ("no scheme", None, ""):
        assert (judged[url].host, judged[url].path, judged[url].rule) == ("", "", None)
        assert judged[url].verdict in ("allow", "block")
    assert train_url_filter(urls.limit(0)).judge(urls).where("verdict is null").count() == 0


def test_pages_of_one_domain_get_both_verdicts(spark):
    # Invented addresses: rules block mostly long ones of one domain and allow mostly short ones of the other.
    rules = {"one.com/ads/": "block", "two.org/doc/": "allow"}
    long = "?a=1&b=2&c=3&id=" + "7" * 30
    urls = [f"http://one.com/ads/{i}{long if i % 10 else ''}" for i in range(100, 200)]
    urls += [f"http://two.org/doc/{i}{'' if i % 10 else long}" for i in range(100, 200)]
    open_urls = [f"http://{host}/new/555{end}" for host in ("one.com", "two.org") for end in ("", long)]
    frame = spark.createDataFrame([(u,) for u in urls + open_urls], "url string")
    judged = {r.url: r.verdict for r in train_url_filter(frame, rules).judge(frame).collect()}
    assert [judged[u] for u in open_urls] == ["allow", "block"] * 2


def test_host_endings_are_counted_over_all_rows(spark):
    # Invented addresses on more hosts than the trees learn from.
    rules = {"com/ads/": "block", "com/doc/": "allow"}
    urls = spark.range(600).selectExpr("concat('http://h', id div 3, '.com/', if(id % 3 = 0, 'ads/', 'doc/'), id) url")
    endings = train_url_filter(urls, rules, examples=30, trees=1).endings.collect()
    assert len(endings) == 200 and {(r.n, r.bad) for r in endings} == {(3, 1)}


def test_trees_learn_from_every_labelled_address(spark, monkeypatch):
    # Invented addresses; every tenth is labelled as bad.
    labelled = spark.range(60_000).selectExpr("concat('http://h', id % 500, '.com/', id) url", "int(id % 10 = 0) bad")
    learnt, fit = [], url_filter.GBTClassifier.fit
    monkeypatch.setattr(url_filter.GBTClassifier, "fit", lambda self, rows: learnt.append(rows.count()) or fit(self, rows))
    train_url_filter(labelled.select("url"), {}, labelled=labelled, trees=1)
    # Half of the addresses are for counting labels and about a fifth of the hosts is kept aside.
    assert 20_000 < learnt[0] < 30_000


def test_labelled_hosts_get_their_other_pages_blocked(spark):
    # Invented hosts below one domain: some are labelled as bad, the domain itself is not.
    bad = [f"casino{i}.example.com" for i in range(40)]
    good = [f"news{i}.example.com" for i in range(160)]
    rows = [(f"http://{h}/{p}/{k * 37 % 101}", int(h in bad)) for h in bad + good for k, p in enumerate("abcdefgh")]
    pages = [f"http://{h}/new/7" for h in bad + good]
    urls = spark.createDataFrame([(u, "kept", 7) for u in pages * 2], "url string, features string, n_chars int")
    labelled = spark.createDataFrame(rows, "url string, bad int")
    judged = train_url_filter(urls, {}, labelled=labelled).judge(urls)
    assert judged.columns == ["url", "features", "n_chars", "host", "path", "rule", "verdict"]
    rows = judged.collect()
    assert len(rows) == 400 and {(r.features, r.n_chars) for r in rows} == {("kept", 7)}
    blocked = {r.host for r in rows if r.verdict == "block"}
    assert len(blocked & set(good)) <= 2 and len(blocked & set(bad)) >= 36


def test_ordinary_pages_are_allowed(spark, data_root):
    """Rules teach nothing about other addresses, so few of these may be blocked."""
    rows = judged_pages(spark, os.path.join(data_root, "sf0.1")).where("rule is null").collect()
    assert sum(r.verdict == "block" for r in rows) <= 0.03 * len(rows)


def test_fingerprints_estimate_similarity(spark):
    words = [f"w{i}" for i in range(400)]
    a, b = " ".join(words), " ".join(words[:300] + [f"x{i}" for i in range(100)])
    docs = spark.createDataFrame([(a, a.upper()), (a, b), (a, "other text of a few words"), (None, "")], "a string, b string")
    rows = with_fingerprints(docs, {"a": "x", "b": "y"}).select(likeness("x", "y").alias("near")).collect()
    same, partly, apart, empty = [r.near for r in rows]
    assert same == empty == 1 and apart < 0.05 and partly == pytest.approx(296 / 496, abs=0.15)


def test_similar_documents_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(200)]
        texts += [" ".join(words[:k] + ["new"] * (k < 200) + words[k:]) for k in (200, 100, 40)] + [" ".join(words[:170]), " ".join(words[:120])]
    texts += ["too short", "Too Short", "", "  ", None]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, query_id int")

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}

    sets = {i: shingles(t) for i, t in enumerate(texts) if i != texts.index("too short") and shingles(t)}
    expected = {
        (i, j, len(a & b) / len(a | b)) for i, a in sets.items() if i % 5 == 0 or i > 59 for j, b in sets.items() if len(a & b) >= 0.8 * len(a | b)
    }
    queries = docs.where("doc_id % 5 = 0 or doc_id > 59")
    assert {tuple(r) for r in similar_documents(queries, docs).collect()} == expected
    assert len(expected) > 40 and similar_documents(queries, docs.limit(0)).count() == 0


def test_languages_of_held_out_documents(spark, sf001):
    truth = {r.doc_id: r.lang for r in read_table(spark, sf001, "documents").collect()}
    held = [r for r in document_languages(spark, sf001).collect() if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) > 0.98 * len(held)
    odd = spark.createDataFrame([(1, None), (2, "12 !?"), (3, "")], "doc_id long, text string")
    empty = train_language_model(spark.createDataFrame([], "lang string, text string"))
    assert {(r.lang_pred, r.score) for r in predict_languages(odd, empty).collect()} == {("und", 0.0)}


def test_quality_of_held_out_documents(spark, sf001):
    labels = {r.doc_id: r.quality for r in read_table(spark, sf001, "labels").collect()}
    held = [r for r in document_quality(spark, sf001).collect() if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in held) > 0.95 * len(held)
    docs = spark.createDataFrame([(1, None, 0.1), (2, "", 0.2)], "doc_id long, text string, score double")
    unlabelled = spark.createDataFrame([], "doc_id long, quality int")
    assert drop_low_quality(docs, unlabelled, threshold=0.5).columns == docs.columns


def test_very_long_texts_take_no_part_in_fitting_the_line_model(spark):
    texts = [("A plain sentence about rivers and hills.", 1), ("$$ !! 00 $$", 0)] * 5
    rows = [(k, text, good) for k, (text, good) in enumerate(texts)]
    schema = "doc_id long, text string, quality int"
    usual = spark.createDataFrame(rows, schema)
    more = spark.createDataFrame([*rows, (90, "$$ !! 00 " * 50, 1), (91, None, 1)], schema)
    labels = more.select("doc_id", "quality")
    fitted = [train_line_model(docs, labels, longest=100) for docs in (usual, more)]
    assert np.array_equal(fitted[0].weights, fitted[1].weights) and fitted[0].stay == fitted[1].stay
