-- uses: moves
WITH RECURSIVE links AS (SELECT DISTINCT source, target FROM moves WHERE source != target),
walk (workspace, reached_workspace, hops) USING KEY (workspace, reached_workspace) AS (
    SELECT source, target, 1 FROM links
    UNION ALL
    SELECT w.workspace, target, w.hops + 1 FROM walk AS w JOIN links ON source = w.reached_workspace
    ANTI JOIN recurring.walk AS seen
      ON seen.workspace = w.workspace AND seen.reached_workspace = target
)
SELECT *, reached_workspace NOT IN (SELECT source FROM links) AS is_final
FROM walk WHERE workspace != reached_workspace
