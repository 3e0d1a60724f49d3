import glob
import tempfile

from hybridrec.__main__ import main
from tests.compare import tables_dir


def test_recommend_and_lookup_write_one_csv_each(spark):
    src = tables_dir("sf0.001")
    base = tempfile.mkdtemp(prefix="cli-")
    users = ["7", "10", " 0012 ", "nobody"]
    main(["precompute", "--tables", src, "--output", base + "/lists"])
    main(["recommend", "--tables", src, "--output", base + "/live"] + users)
    main(["lookup", "--tables", src, "--lists", base + "/lists", "--output", base + "/stored"] + users)
    for name in ("live", "stored"):
        parts = sorted(glob.glob(f"{base}/{name}/part-*.csv"))
        lines = [line for part in parts for line in open(part, encoding="utf-8").read().splitlines()]
        assert lines[0] == "user_id,item_id,rating,title,genres,algo"
        algos = [line.rsplit(",", 1)[1] for line in lines[1:]]
        assert algos == sorted(algos)
