"""In-memory reference implementations for results that cannot be expressed in SQL."""

import numpy as np

from tallyforge.plans.power.readings import POWER_COLUMNS


def page_rank(nodes, edges, damping=0.85):
    """Solve the PageRank linear system and return (node, in_degree, out_degree, score) rows."""
    node_index = {node: i for i, node in enumerate(nodes)}
    adjacency = np.zeros((len(node_index), len(node_index)))
    for source, target in edges:
        adjacency[node_index[target], node_index[source]] = 1
    in_degree = adjacency.sum(axis=1)
    out_degree = adjacency.sum(axis=0)
    transition_matrix = np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / len(node_index)
    )
    teleport = np.full(len(node_index), (1 - damping) / len(node_index))
    scores = np.linalg.solve(
        np.eye(len(node_index)) - damping * transition_matrix, teleport
    )
    return [
        (node, int(in_degree[i]), int(out_degree[i]), float(scores[i]))
        for node, i in node_index.items()
    ]


def area_under_roc(scores, is_positive):
    """Return the fraction of correctly ranked (positive, negative) pairs, counting ties as half."""
    scores = np.asarray(scores)
    is_positive = np.asarray(is_positive)
    signs = np.sign(scores[is_positive][:, None] - scores[~is_positive])
    return float((signs.mean() + 1) / 2)


def simulate_battery(readings, capacity):
    """Simulate a battery and return statistics per building, capacity and month.

    The statistics are the reading count, the energy charged, discharged, exported and imported,
    and the final state of charge.
    """
    watts_by_reading = {
        (row["building_id"], row["measured_at"]): [row[name] for name in POWER_COLUMNS]
        for row in readings
    }
    charge_by_building, monthly_stats = {}, {}
    for (building_id, timestamp), watts in sorted(watts_by_reading.items()):
        if None in watts or not np.isfinite(watts).all():
            continue
        net_kwh = (watts[-1] - sum(watts[:-1])) / 60_000
        old_charge = charge_by_building.get(building_id, 0)
        charge_by_building[building_id] = new_charge = min(
            max(old_charge + net_kwh, 0), capacity
        )
        stats = monthly_stats.setdefault(
            (building_id, capacity, timestamp.date().replace(day=1)), np.zeros(6)
        )
        stats[:5] += np.maximum(
            [
                1,
                new_charge - old_charge,
                old_charge - new_charge,
                old_charge + net_kwh - new_charge,
                new_charge - old_charge - net_kwh,
            ],
            0,
        )
        stats[5] = new_charge
    return [(key, tuple(stats)) for key, stats in monthly_stats.items()]


def compute_outcome_probabilities(home_shot_probs, away_shot_probs):
    """Return home win, draw and away win probabilities by convolving per-shot goal distributions."""
    home_pmf, away_pmf = np.ones(1), np.ones(1)
    for goal_prob in home_shot_probs:
        home_pmf = np.convolve(home_pmf, [1 - goal_prob, goal_prob])
    for goal_prob in away_shot_probs:
        away_pmf = np.convolve(away_pmf, [1 - goal_prob, goal_prob])
    joint_pmf = np.outer(home_pmf, away_pmf)
    return np.tril(joint_pmf, -1).sum(), joint_pmf.trace(), np.triu(joint_pmf, 1).sum()
