import re
from pathlib import Path

import rangefold.llm


def test_readme_example_runs(spark, sample_dir):
    readme = Path(rangefold.llm.__file__).with_name("README.md").read_text()
    namespace = {"spark": spark, "data_dir": sample_dir}
    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], namespace)
    assert namespace["tokens"].filter("size(token_ids) > 10").count() > 100
