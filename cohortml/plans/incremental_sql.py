"""DuckDB reference query that independently verifies the merge of quarterly batches."""

from cohortml.plans.preparation_sql import PATIENT_MEANS

MERGED_PATIENT_MEANS = f"""
SELECT patient_no, readings, deliveries, t, p, r, nbps, nbpd
FROM ({PATIENT_MEANS}) JOIN (
    SELECT patient_no, count(DISTINCT coalesce(quarter(charted_at), 0))::INT AS deliveries
    FROM train_tpr GROUP BY patient_no
) USING (patient_no)"""
