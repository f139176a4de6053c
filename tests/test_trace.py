"""Readable lines of the audit trace. All contents are made up."""

from __future__ import annotations

import pytest

from windrose.operators.trace import result_text, trace_summary

CASES = [
    (None, ""),
    ("[]", "0 record(s)"),
    (' [1, {"a": [2, 3]}, null]\n', "3 record(s)"),
    ("""{"it's": 5, "*": 1.50e3, "": "x", "d": 1}""", "it's: 5, *: 1.50e3, : x"),
    ('{"a": 1, "b": true, "a": null}', "a: None, b: True"),
    ('{"t": "say \\"hi\\"\\u00e9\\n", "l": [1,  2], "o": { "k" :false}}', 't: say "hi"é\n, l: [1,  2], o: { "k" :false}'),
    ('{"long": "' + "x" * 30 + '"}', "long: " + "x" * 25),
    ("{}", ""),
    ("12345678901234567890.10", "12345678901234567890.10"),
    ('"text"', "text"),
    ("false", "False"),
    ("{'single': 1}", "{'single': 1}"),
    ('{"cut": [1, 2', '{"cut": [1, 2'),
    ("[1] [2]", "[1] [2]"),
    ("NaN", "NaN"),
    ("[" * 100_000, "[" * 100),
    ("9" * 5000, "9" * 100),
]


@pytest.mark.parametrize("content, line", CASES)
def test_result_lines(content, line):
    assert result_text(content) == line


def test_results_in_the_table(spark):
    rows = [(1, i, "tool_result", None, None, content) for i, (content, _) in enumerate(CASES)]
    trace = spark.createDataFrame(
        rows, "run_id long, seq long, step string, tool string, input array<struct<key string, value string>>, content string"
    )
    assert [r.detail for r in trace_summary(trace).orderBy("seq").collect()] == [line for _, line in CASES]
