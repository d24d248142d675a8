-- The newest upload of each name.
SELECT *
FROM bucket_uploads
QUALIFY row_number() OVER (PARTITION BY object_name ORDER BY uploaded_at DESC, upload_id DESC) = 1
