from gesso.cli import main

main()
