"""Literal, row-by-row statements of the lifecycle rules, used as test oracles.

They run in plain Python over small inputs and share no code with the library.
"""

from __future__ import annotations

from collections import defaultdict


def claim(receipts, responses):
    """receipts: list of (id, t, end); responses: list of (id, t).

    Events go in time order, receipts before responses at equal time, then by id.
    A response claims the most recent unclaimed receipt with t_r <= t <= end.
    Returns {receipt_id: (response_id, response_t)}.
    """
    timeline = [(t, 0, rid, end) for rid, t, end in receipts] + [(t, 1, vid, None) for vid, t in responses]
    timeline.sort(key=lambda x: (x[0], x[1], x[2]))
    live = []  # unclaimed receipts in arrival order
    claims = {}
    for t, kind, eid, end in timeline:
        if kind == 0:
            live.append((eid, t, end))
            continue
        for i in range(len(live) - 1, -1, -1):
            rid, rt, rend = live[i]
            if rt <= t <= rend:
                claims[rid] = (eid, t)
                del live[i]
                break
    return claims


def lifecycle(events, durations):
    """events: dicts with transaction_id, account_id, event, offer_id, time_since_test_start.

    durations: {offer_id: duration}. Returns {receipt id: lifecycle dict}.
    """
    groups = defaultdict(lambda: {"r": [], "v": [], "c": []})
    for e in events:
        if e["account_id"] is None or e["offer_id"] is None:
            continue
        key = (e["account_id"], e["offer_id"])
        t = e["time_since_test_start"]
        if e["event"] == "offer received" and e["offer_id"] in durations:
            groups[key]["r"].append((e["transaction_id"], t, t + durations[e["offer_id"]]))
        elif e["event"] == "offer viewed":
            groups[key]["v"].append((e["transaction_id"], t))
        elif e["event"] == "offer completed":
            groups[key]["c"].append((e["transaction_id"], t))
    out = {}
    for (acct, offer), g in groups.items():
        views = claim(g["r"], g["v"])
        comps = claim(g["r"], g["c"])
        for rid, t, end in g["r"]:
            v = views.get(rid, (None, None))
            c = comps.get(rid, (None, None))
            out[rid] = dict(
                account_id=acct,
                transaction_id=rid,
                offer_id=offer,
                received_at=t,
                ended_at=end,
                view_transaction_id=v[0],
                viewed_at=v[1],
                comp_transaction_id=c[0],
                completed_at=c[1],
            )
    by_account = defaultdict(list)
    for row in out.values():
        active_end = row["ended_at"] if row["completed_at"] is None else min(row["ended_at"], row["completed_at"])
        by_account[row["account_id"]].append((row["transaction_id"], row["received_at"], active_end))
    for acct, periods in by_account.items():
        for a, sa, ea in periods:
            out[a]["n_overlapping_offers"] = sum(1 for b, sb, eb in periods if b != a and sa < eb and ea > sb)
    return out


def overlap_pairs(periods):
    """periods: list of (account, id, start, end). Returns a set of (id, other id)."""
    pairs = set()
    by_account = defaultdict(list)
    for acct, tid, s, e in periods:
        by_account[acct].append((tid, s, e))
    for items in by_account.values():
        for a, sa, ea in items:
            for b, sb, eb in items:
                if a != b and sa < eb and ea > sb:
                    pairs.add((a, b))
    return pairs
