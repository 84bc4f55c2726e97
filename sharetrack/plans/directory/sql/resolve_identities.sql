WITH RECURSIVE uses AS (
    SELECT DISTINCT ident,
           nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                              'abcdefghijklmnopqrstuvwxyz'), '') AS address
    FROM member_snapshots
    WHERE ident <> ''
),
reached (ident, other) AS (
    SELECT ident, ident FROM uses
    UNION
    SELECT reached.ident, there.ident
    FROM reached JOIN uses here ON here.ident = other JOIN uses there USING (address)
)
SELECT reached.ident,
       min(other) AS identity_id,
       count(DISTINCT other) AS n_idents,
       count(DISTINCT address) AS n_addresses
FROM reached JOIN uses ON uses.ident = other
GROUP BY ALL
