"""Value vectors for every column coder, rule table and parser, including the edge cases of each rule."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from firmscope import functions as fx
from firmscope import presets
from firmscope.operators.labels import parse_labels, rejected_labels
from firmscope.sources.registry import read_label_text


def apply(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_null_tokens_whole_cell_only(spark):
    values = [None, "", "暂无", "-", "***", "未公开", "--", "**", "暂无数据", " ", " 暂无"]
    expected = [None] * 6 + ["--", "**", "暂无数据", " ", " 暂无"]
    assert apply(spark, values, lambda c: fx.null_tokens(c, presets.ALL_NULL_TOKENS)) == expected


def test_parse_timestamp_forms(spark):
    values = [
        "2018-05-03 02:00:00", "2017/05/14 02:00", "20160824", "2017-09-18T02:00:00.000000",
        "2016-04-08", "  2016-04-08 ", "2017-3-7 1:2:3", "2017-09-18T02:00:00.5", "2017/5/4",
        "未知", "0000-00-00 00:00:00", "2017-13-45 10:00:00", "", " ", None, "2015-02-30", "2017-09-18T02:00",
        "2017-01-01 24:00:00",
    ]
    expected = [
        datetime(2018, 5, 3, 2), datetime(2017, 5, 14, 2), datetime(2016, 8, 24), datetime(2017, 9, 18, 2),
        datetime(2016, 4, 8), datetime(2016, 4, 8), datetime(2017, 3, 7, 1, 2, 3),
        datetime(2017, 9, 18, 2, 0, 0, 500000), datetime(2017, 5, 4),
        None, None, None, None, None, None, None, None, None,
    ]
    assert apply(spark, values, fx.parse_timestamp) == expected


def test_repair_date(spark):
    values = ["2015-03-07", "2015/3/7", "20150307", "2015年3月7日", "成立于2015-3-7", "2015年2月30日", "不详", None,
              "2012-06-22 10:11:12", "2015-08-01  "]
    d = datetime(2015, 3, 7)
    expected = [d, d, d, d, d, None, None, None, datetime(2012, 6, 22, 10, 11, 12), datetime(2015, 8, 1)]
    assert apply(spark, values, fx.repair_date) == expected


def test_age_days_floors_to_whole_days(spark):
    df = spark.createDataFrame(
        [("2020-01-01 23:00:00", "2020-01-02 01:00:00"), ("2020-01-02 01:00:00", "2020-01-01 23:00:00"),
         ("2020-01-01 00:00:00", "2020-01-03 00:00:00"), (None, "2020-01-01 00:00:00")],
        "a string, b string",
    )
    out = df.select(
        fx.age_days(F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz")).alias("d")
    ).collect()
    assert [r.d for r in out] == [0, -1, 2, None]


def test_operating_state(spark):
    values = ["存续（在营、开业、在册）", "在业", "正常", "非正常户", "吊销，未注销", "吊销,未注销", "吊销，已注销", "注销",
              "注册", "迁出", "迁入", "停业", None, "[正常"]
    assert apply(spark, values, fx.code_operating_state) == [5, 5, 5, 5, 2, 1, 1, 3, 3, 4, 4, 0, 0, 5]


def test_normalize_type_text_is_idempotent(spark):
    values = ["有限责任公司(台港澳合资)", None, " a(b) "]
    once = apply(spark, values, fx.normalize_type_text)
    assert once == ["有限责任公司（港澳台合资）", None, " a（b） "]
    assert apply(spark, once, fx.normalize_type_text) == once


def test_classify_company_type(spark):
    values = ["个体工商户", "农民专业合作经济组织", "有限责任公司（自然人独资）", "有限责任公司（法人独资）（外商投资企业投资）",
              "上市股份有限公司", "股份有限公司分公司（非上市、国有控股）", "机关法人", "外商投资企业办事处", "合资经营（港资）",
              "合伙企业", None, "有限责任公司(自然人独资)"]
    rules = [r[1] for r in presets.COMPANY_TYPE_RULES]
    expected = [rules[0], rules[1], rules[2], rules[2], rules[3], rules[4], rules[5], rules[6], rules[8], "合伙企业",
                None, rules[2]]
    assert apply(spark, values, fx.classify_company_type) == expected


def test_area_and_district_prefix(spark):
    assert apply(spark, ["110105", "11", None, " 330101"], fx.area_prefix) == ["1101", "11", None, " 330"]
    assert apply(spark, ["110100", "1101", " 11010", "1101001"], fx.district_prefix) == ["1101", None, " 110", None]


def test_band_capital_observed(spark):
    values = [None, "100万", "10d", "0", "-5", "10", "10.01", "50", "100", "500", "1000", "1e3", "2000", "5000",
              "10000", "15000", "50000", "50001", "nan", "", " 20 ", "NaN", "-inf", "inf", "322.720000", "1.2e3"]
    expected = [0, 0, 0, 0, 1, 1, 2, 2, 3, 4, 5, 5, 6, 6, 7, 9, 9, 10, 10, 0, 2, 10, 1, 10, 4, 6]
    assert apply(spark, values, fx.band_capital) == expected


def test_band_capital_corrected(spark):
    out = apply(spark, ["15000", "20000", "20001"],
                lambda c: fx.band_capital(c, presets.preset("corrected")["capital_bands"]))
    assert out == [8, 8, 9]


def test_debtor_type_exact(spark):
    values = ["0", "自然人", "1", "企业", "2", "企业法人", None, "", " 0"]
    assert apply(spark, values, fx.code_debtor_type) == [1, 1, 2, 2, 0, 0, 0, 0, 0]


def test_debt_performance(spark):
    assert apply(spark, ["全部未履行", "部分未履行", "已履行", "全部已履行", None], fx.code_debt_performance) == [2, 1, 0, 0, 0]


def test_annual_report(spark):
    values = ["不需要", "已报送", "超期报送", "未报送", "超期未报送", "已报送（补报）", None]
    assert apply(spark, values, fx.code_annual_report) == [5, 4, 3, 2, 2, 4, 0]


def test_customs_status_and_credit(spark):
    assert apply(spark, ["正常", "非正常", "注销", "暂无", "***", None], fx.code_customs_status) == [2, 2, 1, 0, 0, 0]
    values = ["高级认证企业", "一般认证企业", "一般信用企业", "失信企业", "认证企业", "未公开", None]
    assert apply(spark, values, fx.code_credit_level) == [4, 3, 2, 1, 0, 0, 0]


def test_customs_grade(spark):
    values = ["A", "AA", "0", "1.0", "B", "1", "2", "3", "a", "4", "", None]
    assert apply(spark, values, fx.code_customs_grade) == [4, 4, 4, 4, 3, 3, 2, 1, 0, 0, 0, 0]


@pytest.mark.parametrize(
    "line, name, score, reason",
    [
        # Label lines are made up for the test.
        ("甲公司_1_北京87分", "甲公司", 87.0, None),
        ("乙公司_2_上海89.5", "乙公司", 89.0, None),
        ("丙公司_3", None, None, "too_few_fields"),
        ("", None, None, "too_few_fields"),
        ("丁公司_4_华东专家打分", None, None, "no_digits"),
        ("_5_77分_99", "", 77.0, None),
        ("戊公司_6_先75后88", "戊公司", 75.0, None),
    ],
)
def test_label_lines(spark, line, name, score, reason):
    df = spark.createDataFrame([(line,)], "line string")
    row = df.select(
        fx.label_reject_reason(F.col("line")).alias("reason"),
        F.get(fx.label_fields(F.col("line")), 0).alias("name"),
        fx.label_score(F.col("line")).alias("score"),
    ).first()
    assert row.reason == reason
    if reason is None:
        assert (row.name, row.score) == (name, score)


def test_presence_and_padding(spark):
    assert apply(spark, ["a", " a", "a　", "", " ", None], fx.is_padded) == [False, True, True, False, True, None]


def test_corrected_preset_vectors(spark):
    rules = presets.preset("corrected")
    assert apply(spark, ["超期未报送", "已报送"], lambda c: fx.code_annual_report(c, rules["annual_report"])) == [1, 4]
    assert apply(spark, ["注册", "迁入", "注销", "迁出", "在业"],
                 lambda c: fx.code_operating_state(c, rules["operating_state"])) == [0, 0, 3, 4, 5]
    foreign = "有限责任公司（法人独资）（外商投资企业投资）"
    assert apply(spark, [foreign], lambda c: fx.classify_company_type(c, rules["company_type"])) == [
        "外商投资企业_有限责任公司"]


def test_label_file_gives_the_labels_of_its_lines(spark, tmp_path):
    # Lines made up for this test.
    lines = ["甲公司_1_得分85分", "乙公司_2_72.5_3", "", "丙公司_4", "丁 公司_5_ 无", " 戊公司_6_60 "]
    (tmp_path / "labels.txt").write_text("\n".join(lines), encoding="utf-8")
    read = read_label_text(spark, str(tmp_path / "labels.txt"))
    assert sorted(r.line for r in read.collect()) == sorted(lines)
    assert {tuple(r) for r in parse_labels(read).collect()} == {("甲公司", 85.0), ("乙公司", 72.0), (" 戊公司", 60.0)}
    assert {r.line for r in rejected_labels(read).collect()} == {"", "丙公司_4", "丁 公司_5_ 无"}
