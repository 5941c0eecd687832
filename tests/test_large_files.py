"""Record files read in parts, with made-up lines."""

import os

from cdrscope.plans import runs
from cdrscope.sources import lines


def test_line_numbers_do_not_depend_on_the_parts(spark, scratch_dir):
    source = os.path.join(scratch_dir, "in")
    os.makedirs(os.path.join(source, "deep"))
    texts = {"a.txt": "".join(f"a{n}{'x' * (n % 90)}\r\n" for n in range(3000)), "deep/b.txt": "\n\nb\n" * 500, "c.txt": "no end", "d.txt": ""}
    for name, text in texts.items():
        with open(os.path.join(source, name), "w", newline="") as file:
            file.write(text)
    expected = sorted((name[-5], number, line) for name, text in texts.items()
                      for number, line in enumerate(text.removesuffix("\n").split("\n") if text else [], 1))
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        for part in ("1k", "10k", "128m"):
            spark.conf.set(key, part)
            kept = lines.scan_parts(spark, source).persist()
            assert (kept.select("line_no.part").distinct().count() > 1) == (part != "128m")
            assert sorted((row["file_name"][-5], row["line_no"], row["line"]) for row in lines.number_lines(kept).collect()) == expected
            kept.unpersist()
        spark.conf.set(key, "1k")
        quarantine = os.path.join(scratch_dir, "quarantine")
        runs.run_ingest(spark, source, os.path.join(scratch_dir, "records"), quarantine)
        rejected = spark.read.parquet(quarantine).collect()
        assert sorted((row["file_name"][-5], row["line_no"], row["line"]) for row in rejected) == expected
    finally:
        spark.conf.set(key, before)
