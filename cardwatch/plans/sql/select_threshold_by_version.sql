-- Each version's threshold: best F1 meeting recall >= 0.80 and precision >= 0.60, else best F1.
-- needs: threshold_sweep_by_version
SELECT model_version, threshold, f1_score, "precision", recall, feasible FROM (
    SELECT *, recall >= 0.80 AND "precision" >= 0.60 AS feasible,
           row_number() OVER (PARTITION BY model_version
                              ORDER BY (recall >= 0.80 AND "precision" >= 0.60) DESC,
                                       f1_score DESC, threshold) AS rn
    FROM threshold_sweep_by_version) WHERE rn = 1
