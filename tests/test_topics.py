"""Keyword matching, strip patterns and tagging on small hand-built activities."""

import pytest

from filingscope.functions.text import code, keyword_pattern, phrase, term
from filingscope.operators.topics import Topic, TopicDictionary, match_keywords, tag_topics, topic_counts

SCHEMA = "activity_id long, filing_uuid string, general_issue_code string, description string"


def acts(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_whole_word_boundaries(spark):
    rows = [(1, "f", "TRF", "Steel imports"), (2, "f", "TRF", "steelworks"), (3, "f", "TRF", "_steel"),
            (4, "f", "TRF", "éSteel"), (5, "f", "TRF", None), (6, "f", "TRF", "safeguard  duty"),
            (7, "f", "TRF", "SAFEGUARD DUTY!"), (8, "f", "trf", "steel"), (9, "f", None, "steel"),
            (10, "f", "TRA", "R&D credit"), (11, "f", "TRA", "steel1")]
    got = match_keywords(acts(spark, rows), ["steel", "safeguard duty", " r&d credit "], ["TRF", "TRA"])
    assert sorted(r.activity_id for r in got.collect()) == [1, 4, 7, 10]
    ungated = match_keywords(acts(spark, rows), ["steel"])
    assert sorted(r.activity_id for r in ungated.collect()) == [1, 4, 8, 9]


def test_empty_keyword_list_is_an_error():
    with pytest.raises(ValueError):
        keyword_pattern(["", "  ", None])


def dictionary():
    return TopicDictionary((
        Topic("canada", "Canada", ("canada", "Canadian", "canada ")),
        Topic("tariffs", "Tariffs", ("tariff", "tariffs"), codes=("TAR", "TRD")),
        Topic("lumber", "Lumber", ("softwood", "lumber tariffs")),
        Topic("treaty", "Canada without the treaty", ("canada", "canadian"),
              strip_patterns=("united states-mexico-canada agreement",)),
    ))


def test_tagging_with_gates_and_strip_patterns(spark):
    rows = [(1, "a", "TRD", "Canadian lumber tariffs"), (2, "b", "TAX", "tariffs"),
            (3, "c", "TAX", "United States-Mexico-Canada Agreement"),
            (4, "d", "TAX", "United States-Mexico-Canada Agreement and Canadian duties"), (5, "e", "TRD", None)]
    tags = tag_topics(acts(spark, rows), dictionary())
    got = sorted((r.activity_id, r.topic_key) for r in tags.collect())
    assert got == [(1, "canada"), (1, "lumber"), (1, "tariffs"), (1, "treaty"), (3, "canada"),
                   (4, "canada"), (4, "treaty")]
    counts = {r.topic_key: r.activities for r in topic_counts(tags).collect()}
    assert counts == {"canada": 3, "lumber": 1, "tariffs": 1, "treaty": 2, "_total": 7}
    assert [tuple(r) for r in topic_counts(tags.limit(0)).collect()] == [("_total", 0)]


def test_boolean_search(spark):
    rows = [(1, "a", "TRF", "steel quotas"), (2, "a", "TRF", "steel and aluminum"), (3, "a", None, "steel"),
            (4, "a", "XXX", "Forest management plans"), (5, "a", "TRF", None), (6, "a", "TRF", "forest  management")]
    q = (code("TRF") & term("steel") & ~term("aluminum")) | phrase("forest management")
    assert sorted(r.activity_id for r in acts(spark, rows).filter(q).collect()) == [1, 4]
    negated = acts(spark, rows).filter(~term("steel"))
    assert sorted(r.activity_id for r in negated.collect()) == [4, 5, 6]
