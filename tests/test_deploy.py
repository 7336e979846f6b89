"""Applying the differences of two builds to the earlier one gives the later one."""

import datetime as dt

from pyspark.sql import functions as F

from pressroom.operators.current import current_files
from pressroom.operators.front_matter import parse_front_matter
from pressroom.plans import config, deploy, layouts, site
from pressroom.sources import SiteTables

SINCE = dt.datetime(2026, 7, 20, tzinfo=dt.timezone.utc)


def test_earlier_build_and_changes_give_the_later_build(spark, base_dir):
    t = SiteTables(spark, base_dir)
    values = config.base_values(t.site_settings)
    templates = layouts.resolved(t.layouts, t.site_settings)

    def build(rows):
        made = site.render(parse_front_matter(current_files(rows)), t.authors, t.asset_files, values, templates)
        return {r.url: (r.html, r.bytes) for r in made.collect()}

    before = build(t.source_files.where(F.col("scanned_at") < F.lit(SINCE)))
    after = build(t.source_files)
    wanted = {(path, "delete", None) for path in before.keys() - after.keys()}
    wanted |= {(path, "add", after[path][1]) for path in after.keys() - before.keys()}
    wanted |= {(path, "replace", after[path][1]) for path in after.keys() & before.keys() if after[path][0] != before[path][0]}
    found = [tuple(r) for r in deploy.deploy_changes(spark, base_dir, SINCE).collect()]
    assert len(found) == len(set(found)) and set(found) == wanted
    assert {action for _, action, _ in found} >= {"add", "replace"}
