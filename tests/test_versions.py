"""Readers of a place find its newest complete version, whatever a later run is doing."""

import uuid

import pytest

from clinlake.sources.versions import VersionedPlace


def test_a_version_is_visible_once_it_is_complete(spark, scratch):
    versions = VersionedPlace(spark, f"{scratch}/place-{uuid.uuid4().hex[:8]}")
    with pytest.raises(LookupError):
        versions.current()
    first = versions.begin()
    for name in ("a", "b"):
        first.write(spark.range(1), name)
    with pytest.raises(LookupError):
        versions.current()
    opened = versions.publish(first)
    second = versions.begin()
    second.write(spark.range(2), "a")
    assert versions.current().number == 1 and versions.current().read("a").count() == 1
    second.write(spark.range(3), "b")
    assert [versions.publish(second).number, versions.publish(second).number] == [2, 2]
    versions.begin().write(spark.range(9), "a")  # this run breaks off
    now = versions.current()
    assert (now.number, now.read("a").count(), now.read("b").count()) == (2, 2, 3)
    assert opened.read("b").count() == 1
    with pytest.raises(KeyError):
        now.read("c")
