"""Ingestion, streaming, graph and tasting queries against their DuckDB definitions,
plus hand-made inputs with odd lines."""

import pytest


def _lines(spark, rows):
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")


def test_literal_lines_are_parsed_without_evaluating_code(spark):
    from ratewise.sources.lines import read_literal_records
    # made-up lines for the test, including malformed and hostile ones
    rows = [
        (1, "d/literal_1.txt", 1, "{'userID': 'u1', 'gameID': 'g1', 'hours': 2, 'text': 'A  b', 'early_access': True}"),
        (2, "d/literal_1.txt", 2, "{'userID': 'u2', 'gameID': 'g2', 'hours': '3.5'}"),
        (3, "d/literal_1.txt", 3, "{'userID': 'u3', 'gameID': 'g3', 'hours': 1.5"),
        (4, "d/literal_1.txt", 4, "__import__('os').system('echo hi')"),
        (5, "d/literal_1.txt", 5, "   "),
        (6, "d/literal_1.txt", 6, "['not', 'a', 'dict']"),
        (7, "d/literal_1.txt", 7, "{'userID': 'u7', 'user_id': 'drop me', 'found_funny': 3, 'compensation': None}"),
    ]
    parsed, rejects = read_literal_records(_lines(spark, rows))
    got = {r["line_id"]: r for r in parsed.collect()}
    assert sorted(got) == [1, 7]
    assert got[1]["hours"] == 2.0 and got[1]["review_text"] == "A  b" and got[1]["early_access"] is True
    assert got[7]["found_funny"] == 3 and got[7]["item_id"] is None
    assert sorted(r["line_id"] for r in rejects.collect()) == [2, 3, 4, 5, 6]


def test_keyvalue_values_are_never_inherited(spark):
    from ratewise.sources.lines import read_keyvalue_records
    rows = [
        (1, "kv_a.txt", 1, "review/overall: 4.5"), (2, "kv_a.txt", 2, "review/time: 100"),
        (3, "kv_a.txt", 3, ""), (4, "kv_a.txt", 4, "review/time: 200"),
        (5, "kv_a.txt", 5, "review/overall: 2.0"), (6, "kv_a.txt", 6, "review/overall: "),
        (7, "kv_a.txt", 7, "review/time: 300"), (8, "kv_b.txt", 1, "review/overall: 3.0"),
        (9, "kv_b.txt", 2, "review/time: x"), (10, "kv_b.txt", 3, "review/time: 400"),
    ]
    got = {(r["file_name"], r["line_no"]): (r["time_unix"], r["overall"])
           for r in read_keyvalue_records(_lines(spark, rows)).collect()}
    assert got == {("kv_a.txt", 2): (100, 4.5), ("kv_a.txt", 4): (200, None),
                   ("kv_a.txt", 7): (300, None), ("kv_b.txt", 3): (400, None)}


def test_html_rows_ignore_attribute_text(spark):
    from ratewise.sources.html import extract_html_rows
    cells = "".join(f"<td>v{i}</td>" for i in range(2, 14))
    page = ("<table><tr><th>X</th><th>Filing</th></tr>"
            f"<tr><td>M</td>{cells}</tr>"
            '<tr><td></td><td title="a > b" data-x="c>d">  A &amp; B  </td><td>x</td></tr></table>')
    pages = spark.createDataFrame([(1, page), (2, "<html><body>no table</body></html>")], "page_id long, html string")
    got = sorted(extract_html_rows(pages).collect(), key=lambda r: r["row_no"])
    assert [r["row_no"] for r in got] == [1, 2]
    assert got[0]["filed_at"] == "v2" and got[0]["value"] == "v13"
    assert got[1]["filed_at"] == "A & B" and got[1]["trade_date"] == "x" and got[1]["ticker"] is None


def test_cliques_of_a_complete_graph(spark):
    from ratewise.operators.graph import cliques
    edges = spark.createDataFrame([(1, 2), (2, 1), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4), (4, 4), (4, 5)],
                                  "src long, dst long")
    got = sorted(tuple(r) for r in cliques(edges).collect())
    assert got == [(3, 1, 2, 3, None), (3, 1, 2, 4, None), (3, 1, 3, 4, None), (3, 2, 3, 4, None), (4, 1, 2, 3, 4)]
