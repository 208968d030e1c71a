"""Code standards read from CSV files: every text comes back as it was, and a missing column is reported."""

from __future__ import annotations

import pytest

from firmscope.plans import queries
from firmscope.sources.registry import CSV_TEXT, SourceError, read_source

ODD_TEXTS = ["0110", " a ", "", None, 'say "so"', "a,b", "two\nlines", "two\r\nlines", "back\\slash", "\\", '"', "'", "中文"]


def test_texts_survive_the_round_trip(spark, tmp_path):
    rows = [(a, b) for a in ODD_TEXTS for b in ("x", None, "", 'q"')]
    df = spark.createDataFrame(rows, "district_symbol string, district_name string")
    df.select("district_name", "district_symbol").write.options(**CSV_TEXT).csv(f"{tmp_path}/district_codes")
    back = read_source(spark, str(tmp_path), "district_codes", "csv")
    assert sorted(map(repr, map(tuple, back.collect()))) == sorted(map(repr, rows))


def test_columns_are_found_by_name(spark, tmp_path, small_dir):
    (tmp_path / "economic_category").write_text(
        'extra,main_category,category_name,category_code\n1,农业,谷物种植,0111\n2,,"a,""b""",0112\n3,工业,"",0113\n',
        encoding="utf-8")
    (tmp_path / "company_type_standard").write_text(
        "company_type_name,company_main_type_name\n有限责任公司(自然人),内资\n", encoding="utf-8")
    (tmp_path / "district_codes").write_text("district_name,district_symbol\n江宁,010203\n", encoding="utf-8")
    rows = {tuple(r) for r in queries.load_standards(spark, str(tmp_path)).collect()}
    assert rows == {
        ("economic_category", "谷物种植", "农业", 1), ("economic_category", 'a,"b"', None, None),
        ("economic_category", "", "工业", 2), ("company_type_standard", "有限责任公司（自然人）", "内资", 1),
        ("district_codes", "0102", "江宁", 1)}


def test_a_missing_column_names_file_and_column(spark, tmp_path):
    (tmp_path / "district_codes").write_text("district_name\n江宁\n", encoding="utf-8")
    with pytest.raises(SourceError, match=r"district_symbol.*district_codes"):
        read_source(spark, str(tmp_path), "district_codes", "csv")
