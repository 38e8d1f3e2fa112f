import re
from pathlib import Path

import rangefold
from rangefold.queries import discover_queries

README = Path(__file__).parent.parent / "README.md"


def test_readme_examples_run(spark, tmp_path, odd_dir, monkeypatch):
    monkeypatch.setattr(rangefold, "build_session", lambda: spark)
    namespace = {"data_dir": odd_dir, "jobs_dir": tmp_path}
    for example in re.findall(r"```python\n(.*?)```", README.read_text(), re.DOTALL):
        exec(example, namespace)
    for job in ("view_counts", "user_status", "slow_views", "streaks"):
        assert not namespace["catalog"][job].read().isEmpty()


def test_every_query_is_documented():
    listing = (README.parent / "docs" / "queries.md").read_text()
    assert set(re.findall(r"^- \*\*(\w+)\*\*", listing, re.MULTILINE)) == set(
        discover_queries()
    )
