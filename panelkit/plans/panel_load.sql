SELECT * FROM typed_panel
