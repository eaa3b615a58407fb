WITH checks AS (
    SELECT record_id,
        coalesce(given_id, '') = '' AS id_missing,
        given_id != '' AND valid_id IS NULL AS id_malformed,
        valid_id[5:10] != strftime(born, '%y%m%d') AS id_birth_mismatch,
        born > enrolled AS born_after_enrolment,
        enrolled - born > 40000 AS implausible_age,
        enrolled > uploaded_at::DATE AS enrolled_after_upload
    FROM cleaned_rows
)
SELECT record_id, check_name FROM checks UNPIVOT (failed FOR check_name IN (COLUMNS(* EXCLUDE (record_id))))
WHERE failed
