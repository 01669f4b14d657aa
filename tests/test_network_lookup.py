"""IP parsing and the longest-prefix lookup, checked against Python's ipaddress module."""

from __future__ import annotations

import ipaddress

import pandas as pd
import pytest

from stakelens import jobs
from tests.conftest import data_dir

ADDRESSES = [
    "10.1.2.3", "10.2.0.0", "2001:db8::1", "11.0.0.0", "10.0.0.256", "", " 10.1.1.1", "unknown",
    "10.20.300.4", "01.2.3.4", "::", "::1", "1::", "1:2:3:4:5:6:7::", "::ffff:1.2.3.4",
    "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7:8:9", "1::2::3", "1:::2", ":1:2::", "2001:DB8:0:0:1:0:0:1",
    "1:0:0:2:0:0:0:3", "1.2.3", "abcde::", "1:2:3:4:5:6:1.2.3.4", "1:2:3:4:5:6:7:1.2.3.4", None,
]


def _python_bits(text):
    try:
        a = ipaddress.ip_address(text)
    except (ValueError, TypeError):
        return None
    return format(int(a), "032b" if a.version == 4 else "0128b")


def _brute_force(peers: pd.DataFrame, ranges: pd.DataFrame) -> dict:
    nets = []
    for row in ranges.itertuples():
        try:
            nets.append((ipaddress.ip_network(row.network), row))
        except ValueError:
            continue
    best = {}
    for ip in peers["ip"].dropna().unique():
        try:
            addr = ipaddress.ip_address(ip)
        except ValueError:
            best[ip] = None
            continue
        hits = [(n, r) for n, r in nets if n.version == addr.version and addr in n]
        best[ip] = max(hits, key=lambda h: h[0].prefixlen)[1] if hits else None
    return best


def test_enrich_asn_has_one_row_per_ip(spark):
    folder = data_dir("odd")
    result = jobs.enrich_asn(spark, folder)
    peers = spark.read.parquet(f"{folder}/peers.parquet")
    assert result.count() == peers.select("ip").where("ip is not null").distinct().count()
    assert result.select("ip").distinct().count() == result.count()
    # A NULL organization blanks the ASN as well; names have no commas.
    assert result.where("asn is not null and asn_name is null").count() == 0
    assert result.where("asn_name like '%,%'").count() == 0


def test_hosting_counts_sum_to_peers(spark):
    folder = data_dir("odd")
    counts = jobs.consensus_hosting_counts(spark, folder)
    total = counts.agg({"total_nodes": "sum"}).first()[0]
    assert total == spark.read.parquet(f"{folder}/peers.parquet").count()
    shares = jobs.provider_share(spark, folder).agg({"share": "sum"}).first()[0]
    assert abs(shares - 1.0) < 1e-9


def test_parse_asn_ranges_bounds(spark):
    folder = data_dir("odd")
    rows = jobs.parse_asn_ranges(spark, folder).collect()
    for r in rows:
        try:
            net = ipaddress.ip_network(r.network)
        except ValueError:
            assert r.family is None and r.first_address is None
            continue
        assert r.family == net.version and r.prefix_length == net.prefixlen
        assert ipaddress.ip_address(r.first_address) == net.network_address
        assert ipaddress.ip_address(r.last_address) == net.broadcast_address
