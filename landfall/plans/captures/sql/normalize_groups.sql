-- uses: records
SELECT workspace, name AS displayName FROM records WHERE resource = 'groups'
