import re
import runpy
from pathlib import Path

from lakemill import cli, llm
from tests.helpers import values


def test_readme_examples_run(spark, sample_dir, tmp_path):
    readme = (Path(llm.__file__).parent / "README.md").read_text()
    namespace = {"spark": spark, "data": sample_dir, "out": str(tmp_path)}
    exec("\n".join(re.findall(r"```python\n(.*?)```", readme, re.DOTALL)), namespace)

    assert values(
        namespace["perplexities"].filter("perplexity > 1"), "doc_id"
    ) == values(namespace["clean"], "doc_id")
    assert len(namespace["ids"]) == namespace["mask"].true_count == 2048
    text, spans = (
        namespace["chats"]
        .filter("size(loss_spans) > 0")
        .select("text", "loss_spans")
        .first()
    )
    assert text[: spans[0].start].endswith("Assistant: ") and text[
        : spans[0].end
    ].endswith("</s>")


def test_predefined_query_runs_from_cli(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    monkeypatch.setattr(
        "sys.argv",
        ["llm", "license_matches", sample_dir, "--output", str(tmp_path / "matches")],
    )
    runpy.run_module("lakemill.llm")
    assert "MIT" in values(spark.read.parquet(str(tmp_path / "matches")), "license")
