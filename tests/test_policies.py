"""Tests for how each report handles each kind of malformed line, using synthetic examples."""

import pytest
from pyspark.errors import PySparkException

from breachbook.ingest.export import CSV_HEADER
from breachbook.plans import jobs
from breachbook.sources.policies import apply_policy, read_fields, scan_delimited
from tests.samples import GOLDEN_LINES, make_lines_df

# One letter per standard job, in job order: h = header, d = dropped, f = fatal, u = used.
VERDICTS = {
    CSV_HEADER + ",first in its file": "hhuhhhhhhhhh",
    "UK,2015,DDoS,IT,1.00,10,Insider,Zero-day,Firewall,7": "uuuuuuuuuuuu",
    "UK,2015,DDoS": "uuudffddffdd",
    "": "ududffddffdd",
    ",,,,,,,,,,": "ddudffddffdd",
    "UK,2015,DDoS,IT,n/a,10,Insider,Zero-day,Firewall,7": "uuuuufdufuuu",
    "UK,2015,DDoS,IT,1.00,many,Insider,Zero-day,Firewall,7": "uuufufuuuuuu",
    "UK,2015,DDoS,IT,1.00, 10,Insider,Zero-day,Firewall,7": "uuuuufuuuuuu",
    "UK,2015,DDoS,IT,1.00,10,Insider,Zero-day,Firewall,7.5": "uuuufuddufuu",
    "UK,2015,DDoS,IT,1.00,10,Insider,Zero-day,Firewall,": "uuuufuddufdu",
    "UK,2015,DDoS,IT,1.00,10,Insider,Zero-day,Firewall, 7": "uuuufuuuufuu",
    "UK,unknown,DDoS,IT,1.00,10,Insider,Zero-day,Firewall,7": "uuuuuuuuuuuf",
    CSV_HEADER: "uhuhffddffdd",
    "UK,2015,DDoS,IT,1.00,10,Foreign Country,Zero-day,Firewall,7": "uuuhuuuuuuuu",
    '"Korea, South",2015,DDoS,IT,1.00,10,Insider,Zero-day,Firewall,7': "uuufffddffdf",
}


def evaluate_policies(spark, lines, policies):
    parsed_df = read_fields(make_lines_df(spark, lines), policies)
    rows = parsed_df.select(
        "line", *(policy.verdict() for policy in policies)
    ).collect()
    return {
        line: "".join(verdict[0] for verdict in verdicts) for line, *verdicts in rows
    }


def test_standard_job_policies_return_expected_verdicts(spark):
    assert (
        evaluate_policies(
            spark, list(VERDICTS), [job.policy for job in jobs.standard_jobs()]
        )
        == VERDICTS
    )


def test_compat_trends_drop_invalid_keys_before_validating_year(spark):
    expected = {
        "UK,FY15,DDoS,IT": "ff",
        "New Zealand,FY15,DDoS,IT": "fd",
        "UK, 2015,DDoS,IT": "fd",
        "UK,2015,,IT": "ud",
        "UK,2015,Worm|Dropper,IT": "ud",
    }
    policies = [jobs.ATTACK_TRENDS.policy, jobs.ATTACK_TRENDS_COMPAT.policy]
    assert evaluate_policies(spark, list(expected), policies) == expected


def test_strict_scan_raises_on_fatal_line(spark):
    lines_df = make_lines_df(spark, [CSV_HEADER, "UK,2015,DDoS", GOLDEN_LINES[1]])
    policy = jobs.BEST_DEFENSE_BY_COUNTRY.policy
    assert apply_policy(lines_df, policy).select(
        "country", "resolution_hours"
    ).collect() == [("Brazil", 10)]
    with pytest.raises(
        PySparkException, match=f"file 1 at byte offset {len(CSV_HEADER) + 1}"
    ):
        apply_policy(lines_df, policy, strict=True).count()


def test_scan_delimited_applies_policy_to_csv_file(spark, tmp_path):
    (tmp_path / "incidents.csv").write_text("\n".join(GOLDEN_LINES))
    job = jobs.INCIDENTS_BY_COUNTRY
    counts_df = job.analysis(
        scan_delimited(spark, str(tmp_path / "incidents.csv"), job.policy)
    )
    assert dict(counts_df.collect()) == {
        "Brazil": 4,
        "China": 1,
        "New Zealand": 3,
        "UK": 5,
    }
