import re
from decimal import Decimal
from pathlib import Path

import lakemill
from tests.helpers import collect_tuples


def test_readme_examples_run_as_written(spark, tmp_path, monkeypatch):
    csv_path = tmp_path / "stage" / "payments" / "today.csv"
    csv_path.parent.mkdir(parents=True)
    # Customer names and phone numbers are synthetic test data.
    csv_path.write_text(
        "customer,phone,amount\nAnn,555-010-0199,1.005\n,555-010-0100,2\nBob,,much\n"
    )
    monkeypatch.setattr(lakemill, "build_session", lambda: spark)

    readme = (Path(__file__).parents[1] / "README.md").read_text()
    code = "\n".join(re.findall(r"```python\n(.*?)```", readme, re.DOTALL))
    namespace = {}
    exec(re.sub(r'"(lake|stage)"', rf'"{tmp_path}/\1"', code), namespace)

    published_df = namespace["warehouse"].read("publish.payments")
    assert collect_tuples(published_df, "customer", "phone", "amount") == [
        ("Ann", "***-***-0199", Decimal("1.01"))
    ]
