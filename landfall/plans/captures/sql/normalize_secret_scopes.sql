-- uses: records
SELECT workspace, name, vals[2] AS platform_scope, vals[3] AS azure_keyvault_scope,
       vals[4] AS keyvault_resource_id, vals[5] AS keyvault_dns_name
FROM records WHERE resource = 'secret_scopes'
