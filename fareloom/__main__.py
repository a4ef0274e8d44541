from fareloom.cli import main

main()
