WITH p AS (
  SELECT listingId, predictions, row_number() OVER (PARTITION BY listingId ORDER BY updatedAt DESC) AS rn
  FROM price_predictions WHERE listingId IS NOT NULL
), n AS (
  SELECT listingId, coalesce(predictions, []) AS pts FROM p WHERE rn = 1
), w AS (
  SELECT listingId, len(pts) AS points,
    list_reduce(list_prepend({'amax': 0::DECIMAL(18,2), 'af': 0, 'pmax': 90.0::DOUBLE, 'pf': 0, 'a': NULL::DECIMAL(18,2), 'p': NULL::DOUBLE},
                list_transform(pts, lambda x: {'amax': 0::DECIMAL(18,2), 'af': 0, 'pmax': 0.0::DOUBLE, 'pf': 0, 'a': x.amount, 'p': x.probability})),
      lambda acc, x: {
        'amax': CASE WHEN coalesce(x.a > acc.amax, false) THEN x.a ELSE acc.amax END,
        'af': acc.af + CASE WHEN coalesce(x.a > acc.amax, false) THEN 0 ELSE 1 END,
        'pmax': CASE WHEN coalesce(x.p > acc.pmax, false) THEN x.p ELSE acc.pmax END,
        'pf': acc.pf + CASE WHEN coalesce(x.p > acc.pmax, false) THEN 0 ELSE 1 END,
        'a': NULL::DECIMAL(18,2), 'p': NULL::DOUBLE}) AS r
  FROM n
)
SELECT listingId AS listing_id, points, r.af AS amount_faults, r.pf AS probability_faults, r.af > 0 OR r.pf > 0 AS faulty FROM w
