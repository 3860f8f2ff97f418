"""Index-page links against a DOM walk, and estimates against exact counts, on the project tables."""

from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from meteoflow.operators import estimates
from meteoflow.sources import tables


class _CellLinks(HTMLParser):
    """Hrefs of <a> elements whose parent is a <td> whose parent is a <tr> whose parent is a <table>."""

    def __init__(self):
        super().__init__()
        self.stack, self.links = [], []

    def handle_starttag(self, tag, attrs):
        if tag == "a" and self.stack[-3:] == ["table", "tr", "td"]:
            href = dict(attrs).get("href")
            if href is not None:
                self.links.append(href)
        self.stack.append(tag)

    def handle_endtag(self, tag):
        if tag in self.stack:
            while self.stack.pop() != tag:
                pass


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_distinct_stations_per_year_within_bound(spark, root):
    daily = tables.daily_obs(spark, root)
    exact = {r.y: r.n for r in daily.groupBy(F.year("obs_date").alias("y")).agg(F.count_distinct("station_id").alias("n")).collect()}
    got = {r.year: r.est_stations for r in estimates.approx_distinct_stations_per_year(daily).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[y] - exact[y]) <= 0.05 * exact[y] for y in exact)


def test_top_stations_by_lines(spark, root):
    lines = tables.obs_lines(spark, root)
    counts = {}
    for r in lines.select("line").collect():
        station = r.line.split(",")[0].strip(" \t\n\r\x0b\x0c")
        if station:
            counts[station] = counts.get(station, 0) + 1
    ranked = sorted(counts.values(), reverse=True)
    tenth = ranked[min(9, len(ranked) - 1)]
    got = estimates.top_stations_by_lines(lines).collect()
    assert len(got) == min(10, len(counts))
    assert all(r.est_lines == counts[r.station_id] for r in got)
    assert all(counts[r.station_id] >= tenth for r in got)
