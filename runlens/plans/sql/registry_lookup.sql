SELECT clave, cuit FROM reg_lookup
