SELECT ID_Cliente, cuit, nombre_cliente, gerente_responsable, cuit_es_dummy FROM dim_clients
