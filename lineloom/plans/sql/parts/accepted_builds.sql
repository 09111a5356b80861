SELECT invocation_id, finished_at, command, dataset_namespace, lower(profile.type) AS adapter,
    TRY_CAST(manifest_json AS JSON) AS manifest, TRY_CAST(run_results_json AS JSON) AS results,
    TRY_CAST(catalog_json AS JSON) AS listing
FROM build_artifacts JOIN {{build_artifact_check}} USING (invocation_id)
WHERE accepted
