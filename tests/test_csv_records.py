"""Round trip: rows written by Python's csv module are split back into the same fields."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st

from bizspark.sources.csv_records import parse_file, split_records

FIELD = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\r\x00"),
                max_size=12)


@settings(max_examples=200, deadline=None)
@given(st.sampled_from([",", ";", "\t", "|"]), st.integers(1, 5), st.data())
def test_written_rows_parse_back(delimiter, width, data):
    header = [f"c{i}" for i in range(width)]
    rows = data.draw(st.lists(st.lists(FIELD, min_size=width, max_size=width), max_size=6))
    buf = io.StringIO()
    w = csv.writer(buf, delimiter=delimiter, quoting=csv.QUOTE_ALL, lineterminator="\n")
    w.writerow(header)
    w.writerows(rows)
    got_header, records = parse_file(buf.getvalue(), delimiter)
    assert got_header == header
    records = list(records)
    assert [fields for _, fields, problem in records] == rows
    assert all(problem is None for _, _, problem in records)


def test_line_numbers_count_quoted_breaks():
    text = 'a,b\n"x\ny",1\n\n2,3\n'
    assert [(ln, f) for ln, f, _ in split_records(text, ",")] == [(1, ["a", "b"]), (2, ["x\ny", "1"]),
                                                                  (5, ["2", "3"])]


def test_returns_within_lines_are_data():
    text = 'a,b\r\nx\ry,"1\r\n2"\r\n"",\n""\n \t\n"open\r'
    assert list(split_records(text, ",")) == [(1, ["a", "b"], True), (2, ["x\ry", "1\r\n2"], True), (4, ["", ""], True), (5, [""], True),
                                              (7, ["open\r"], False)]
