"""Files that the exchange of fingerprints leaves in the shared folder."""

from pathlib import Path

from lumicat.llm import copies
from lumicat.session import new_run_dir


def test_one_answer_file_for_each_input_file(spark, tmp_path, monkeypatch):
    spark.range(4000).selectExpr("id AS doc_id", "concat('text ', id % 1500) AS text").repartition(30).write.parquet(str(tmp_path / "docs"))
    made = []
    monkeypatch.setattr(copies, "new_run_dir", lambda spark, purpose: made.append(new_run_dir(spark, purpose)) or made[-1])
    found = copies.exact_copies(spark.read.parquet(str(tmp_path / "docs")))
    assert found.where("kept").count() == 1500 and found.where("doc_id <> keep_id").count() == 2500
    answers = next(folder for folder in made if "answers" in folder)
    assert len(list(Path(answers.removeprefix("file:")).rglob("*.parquet"))) == 30
