"""Landed feed tables built from text."""


def feed_table(spark, files: dict[str, str]):
    """A landed feed table (feed_file, line_no, line) from file texts split on LF."""
    rows = []
    for name, text in files.items():
        for i, line in enumerate(text.split("\n"), start=1):
            rows.append((name, i, line))
    return spark.createDataFrame(rows, "feed_file string, line_no int, line string")
