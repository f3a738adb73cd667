SELECT * FROM dim_producto
