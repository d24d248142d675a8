SELECT object_name, upload_id, uploaded_at, size_bytes
FROM @current_objects ANTI JOIN processed_files USING (object_name)
WHERE regexp_full_match(object_name, '[^/]*\.csv')
