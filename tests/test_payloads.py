"""Odd payloads: usable elements are kept and text that is not one JSON value is refused."""

from textsentiment.functions.json import json_path_or_empty
from textsentiment.sources.responses import (SEARCH, distinct_responses, extract_texts,
                                             payload_failures, without_payload)

# Payloads made up for the test, some deliberately damaged.
PAYLOADS = {
    1: '{"data":[{"text":"a"},"str",{"text":"b"},null,{"id":"1"}]}',
    2: '{"data":[{"text":"a"}]} trailing',
    3: "",
    4: "  ",
    5: '{"meta":{"next_token":"t5"}}',
    6: '{"data":[],"meta":{"next_token":"t6"}}',
    7: '{"data":[{"text":"caf\\u00e9"}],"meta":{"next_token":"t7"}} {"more":1}',
    8: None,
    9: '{"data":[{"text":"caf\\u00e9"}]}',
}


def _responses(spark):
    return spark.createDataFrame(list(PAYLOADS.items()), "response_id long, payload string")


def test_every_element_of_a_valid_payload_gives_a_row(spark):
    rows = extract_texts(_responses(spark), SEARCH).collect()
    assert sorted((r.response_id, r.pos, r.text) for r in rows) == [
        (1, 0, "a"), (1, 1, ""), (1, 2, "b"), (1, 3, ""), (1, 4, ""), (9, 0, "café")]


def test_failures_name_their_reason(spark):
    rows = payload_failures(_responses(spark), SEARCH).collect()
    assert {r.response_id: r.reason for r in rows} == {
        2: "invalid_json", 3: "invalid_json", 4: "invalid_json", 5: "no_array",
        7: "invalid_json", 8: "invalid_json"}


def test_tokens_come_from_valid_payloads_only(spark):
    rows = distinct_responses(without_payload(_responses(spark), SEARCH, ["next_token"])).collect()
    assert {r.response_id: r.next_token for r in rows if r.next_token} == {5: "t5", 6: "t6"}


# More payloads made up for the test. Each says why it fails, or which texts it holds.
STRICT = [
    ("{'data':[{'text':'a'}]}", "invalid_json"),
    ('{"data":[{"text":"a\nb"}]}', "invalid_json"),
    ("1],[2", "invalid_json"),
    ("1,2", "invalid_json"),
    ('{"data":[]}]', "invalid_json"),
    ('{"data":[]}}', "invalid_json"),
    ('{"data":[1,]}', "invalid_json"),
    ('{"data":[01]}', "invalid_json"),
    ("null", "no_array"),
    ('[{"data":[]}]', "no_array"),
    ('{"data":null}', "no_array"),
    ('{"data":"[1]"}', "no_array"),
    ('{"data":{"text":"a"}}', "no_array"),
    (' {"data":[]}\n', []),
    ('{"data":[{"text":"old","text":"new"}],"x":1,"x":2}', ["new"]),
    ('{"data":["{\\"text\\":\\"x\\"}",[{"text":"y"}],{"text":null},{"text":"\\ud83d\\ude00\\n"}]}',
     ["", "", "", "\U0001f600\n"]),
]


def test_payloads_are_read_strictly(spark):
    pages = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(STRICT)],
                                  "response_id long, payload string")
    found = without_payload(pages, SEARCH, ["texts", "reason", "n_comments"]).collect()
    assert {r.response_id: r.reason or r.texts for r in found} == {
        i: want for i, (_, want) in enumerate(STRICT)}
    assert all(r.n_comments == len(r.texts or []) for r in found)


def test_a_token_of_an_invalid_page_is_not_read(spark):
    pages = spark.createDataFrame([(1, "{'meta':{'next_token':'t'}}"), (2, '{"meta":"{}"}'),
                                   (3, '{"meta":{"next_token":"t"}}')], "id long, payload string")
    found = pages.select("id", json_path_or_empty("payload", ["meta", "next_token"]).alias("token"))
    assert {r.id: r.token for r in found.collect()} == {1: "", 2: "", 3: "t"}


def test_a_payload_is_parsed_once(spark):
    pages = spark.createDataFrame([(1, "{}")], "response_id long, payload string")
    fields = without_payload(pages, SEARCH, ["texts", "reason", "n_comments", "next_token"])
    plan = fields._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1


def test_copies_are_drawn_independently_of_the_layout(spark):
    from textsentiment.operators.split import keyed_split

    rows = spark.createDataFrame([(1, "x")] * 60 + [(2, "y")], "id long, text string")
    sides = [sorted(map(tuple, keyed_split(rows.repartition(n), [1, 1], 5, ["id", "text"])
                        .collect())) for n in (1, 7)]
    assert sides[0] == sides[1]
    assert {side for key, _, side in sides[0] if key == 1} == {"0", "1"}
